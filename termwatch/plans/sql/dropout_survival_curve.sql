WITH students AS (
    SELECT level, is_dropout, (date_sub('second', global_start_date, end_date) // (30 * 86400))::INT AS study_month
    FROM targets
    WHERE student_id IS NOT NULL AND is_dropout IN (0, 1) AND global_start_date < end_date
    QUALIFY row_number() OVER (
        PARTITION BY student_id
        ORDER BY is_dropout DESC, CASE WHEN is_dropout = 1 THEN end_date END, end_date DESC, target_id) = 1),
by_month AS (
    SELECT level, study_month, (sum(count(*)) OVER (PARTITION BY level ORDER BY study_month DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_dropout = 1) AS dropouts, count(*) FILTER (is_dropout = 0) AS censored
    FROM students
    GROUP BY level, study_month)
SELECT *, product(1 - dropouts / at_risk) OVER (PARTITION BY level ORDER BY study_month) AS survival FROM by_month
