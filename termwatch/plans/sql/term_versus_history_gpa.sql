-- uses: target_results
SELECT target_id, cohort,
    count(*) FILTER (period < start_date) AS history_exams,
    sum(points) FILTER (period < start_date) / history_exams AS history_gpa,
    count(*) FILTER (period >= start_date) AS term_exams,
    sum(points) FILTER (period >= start_date) / term_exams AS term_gpa,
    CASE sign(term_gpa - history_gpa) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend
FROM target_results
WHERE test_type = 'Экзамен' AND start_date IS NOT NULL
GROUP BY target_id, cohort
