-- uses: dated_assessments
SELECT *,
    CASE grade WHEN 'отлично' THEN 5 WHEN 'хорошо' THEN 4 WHEN 'удовлетворительно' THEN 3
               WHEN 'неудовлетворительно' THEN 2 ELSE 0 END AS points,
    grade IN ('отлично', 'хорошо', 'удовлетворительно', 'зачтено', 'академическая разница') AS passes,
    grade IN ('неудовлетворительно', 'Не зачтено', 'Неявка') AS fails,
    CASE WHEN passes THEN 1 WHEN fails THEN 0
         WHEN regexp_full_match(grade, '-?\d+(\.\d+)?') THEN try_cast(grade AS DOUBLE) END AS credit
FROM (SELECT * EXCLUDE (src_file), count(*) AS copies FROM dated_assessments GROUP BY ALL)
