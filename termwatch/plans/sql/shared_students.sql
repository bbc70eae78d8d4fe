-- uses: known_students
SELECT family, student_id, count(*) AS target_rows, count(DISTINCT cohort) AS cohorts
FROM known_students JOIN targets USING (student_id)
GROUP BY ALL
