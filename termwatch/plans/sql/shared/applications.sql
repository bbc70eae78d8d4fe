SELECT *,
    floor(date_diff('second', dob, office_enrollment_date) / 86400 / 365)::BIGINT AS age_at_enrollment,
    list_avg([score FOR score IN [grade_1, grade_2, grade_3] IF NOT isnan(score)]) AS mean_grade
FROM (SELECT * REPLACE (
    CASE WHEN regexp_full_match(dob, '\d{1,2}\.\d{1,2}\.(19|20|21)\d\d( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(dob, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S']) END AS dob,
    CASE WHEN regexp_full_match(year_enrollment, '\d{1,2}\.\d{1,2}\.(19|20|21)\d\d( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(year_enrollment, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S'])
         WHEN regexp_full_match(year_enrollment, '(19|20|21)\d\d')
         THEN try_strptime(year_enrollment, '%Y') END AS year_enrollment,
    CASE WHEN regexp_full_match(office_enrollment_date, '\d{1,2}\.\d{1,2}\.(19|20|21)\d\d( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(office_enrollment_date, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S']) END AS office_enrollment_date)
    FROM admissions)
