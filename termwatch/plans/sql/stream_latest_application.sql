-- uses: applications
SELECT student_id, count(*) OVER (PARTITION BY student_id) AS applications, admission_id, year_enrollment, country,
    enrolled, mean_grade, age_at_enrollment
FROM applications
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY year_enrollment DESC NULLS LAST, admission_id) = 1
