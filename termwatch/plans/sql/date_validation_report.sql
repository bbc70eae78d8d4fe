-- uses: dated_swipes, applications
SELECT source, column_name, bad_text, count(*) AS row_count, column_name <> 'period' AS is_strict
FROM (
    SELECT 'assessments' AS source, 'period' AS column_name, period AS bad_text FROM assessments WHERE
    CASE WHEN regexp_full_match(period, '\d{1,2}\.\d{1,2}\.(19|20|21)\d\d( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(period, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S']) END IS NULL
    UNION ALL
    SELECT 'swipes', 'swipe_date', swipe_date FROM swipes JOIN dated_swipes USING (swipe_id) WHERE day IS NULL
    UNION ALL
    SELECT 'swipes', 'swipe_time', swipe_time FROM swipes JOIN dated_swipes USING (swipe_id) WHERE clock IS NULL
    UNION ALL
    SELECT 'admissions', 'dob', raw.dob
    FROM admissions raw JOIN applications a USING (admission_id) WHERE a.dob IS NULL
    UNION ALL
    SELECT 'admissions', 'year_enrollment', raw.year_enrollment
    FROM admissions raw JOIN applications a USING (admission_id) WHERE a.year_enrollment IS NULL
    UNION ALL
    SELECT 'admissions', 'office_enrollment_date', raw.office_enrollment_date
    FROM admissions raw JOIN applications a USING (admission_id) WHERE a.office_enrollment_date IS NULL
)
WHERE bad_text IS NOT NULL
GROUP BY source, column_name, bad_text
