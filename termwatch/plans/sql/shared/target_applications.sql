-- uses: applications
SELECT t.target_id, t.cohort, a.*
FROM targets t
JOIN applications a ON a.student_id = t.student_id AND a.office_enrollment_date <= t.end_date
