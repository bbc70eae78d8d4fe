SELECT * REPLACE (
    CASE WHEN regexp_full_match(period, '\d{1,2}\.\d{1,2}\.(19|20|21)\d\d( ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(period, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S']) END AS period)
FROM assessments
