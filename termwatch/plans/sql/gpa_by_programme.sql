-- uses: results, applications
WITH enrolments AS (
    SELECT student_id, office_enrollment_date, spec_code, edu_level
    FROM applications
    WHERE enrolled = 'Да' AND office_enrollment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, office_enrollment_date ORDER BY admission_id) = 1)
SELECT spec_code, edu_level,
    floor(date_diff('second', office_enrollment_date, period) / 86400 / 365)::BIGINT + 1 AS programme_year,
    count(DISTINCT results.student_id) AS students, count(*) AS exams, avg(points) AS gpa
FROM results ASOF JOIN enrolments
    ON results.student_id = enrolments.student_id AND period >= office_enrollment_date
WHERE test_type = 'Экзамен' AND period IS NOT NULL
GROUP BY ALL
