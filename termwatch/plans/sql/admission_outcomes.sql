-- uses: applications
SELECT year(year_enrollment)::INT AS intake_year, spec_code, count(*) AS applications,
    count(DISTINCT student_id) AS applicants,
    count(DISTINCT student_id) FILTER (enrolled = 'Да') AS enrolled_students,
    count(DISTINCT student_id) FILTER (enrolled = 'Да' AND has_left) AS dropout_students,
    min(mean_grade) FILTER (enrolled = 'Да') AS min_score,
    median(mean_grade) FILTER (enrolled = 'Да') AS median_score
FROM applications
LEFT JOIN (SELECT student_id, bool_or(is_dropout = 1) AS has_left FROM targets GROUP BY student_id) USING (student_id)
GROUP BY ALL
