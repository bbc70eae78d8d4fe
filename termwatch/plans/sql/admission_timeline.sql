-- uses: target_applications
SELECT target_id, admission_id, row_number() OVER by_date AS seq, office_enrollment_date, year_enrollment,
    coalesce(date_diff('second', lag(office_enrollment_date) OVER by_date, office_enrollment_date) // 86400, 0)
        AS gap_days,
    age_at_enrollment, mean_grade,
    row_number() OVER (PARTITION BY target_id ORDER BY year_enrollment DESC NULLS LAST, admission_id) = 1 AS is_latest
FROM target_applications
WINDOW by_date AS (PARTITION BY target_id ORDER BY office_enrollment_date, admission_id)
