-- uses: target_results
WITH counts AS (
    SELECT target_id, cohort, test_type, count(*) AS n FROM target_results WHERE test_type IS NOT NULL GROUP BY ALL),
listed (test_type, english) AS (VALUES
    ('Экзамен', 'exam'),
    ('Зачет', 'zachot'),
    ('Дифференцированный зачет', 'diff_zachot'),
    ('Государственный экзамен', 'state_exam'),
    ('Контрольная работа', 'test'),
    ('Курсовая работа', 'course_work'),
    ('Курсовой проект', 'course_project'),
    ('Реферат', 'abstract'),
    ('Выпускная квалификационная работа', 'thesis'))
SELECT target_id, test_type, cohort, coalesce(english, test_type) AS feature, english IS NOT NULL AS is_listed,
    coalesce(n, 0) AS results
FROM (SELECT DISTINCT target_id, cohort FROM counts)
JOIN (SELECT DISTINCT cohort, test_type FROM counts) USING (cohort)
LEFT JOIN counts USING (target_id, cohort, test_type)
LEFT JOIN listed USING (test_type)
