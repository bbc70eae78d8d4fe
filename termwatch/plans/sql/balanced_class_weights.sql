SELECT *, max(class_rows) OVER (PARTITION BY cohort) / class_rows AS weight
FROM (
    SELECT target_id, cohort, is_dropout, count(*) OVER (PARTITION BY cohort, is_dropout) AS class_rows
    FROM targets WHERE is_dropout IN (0, 1))
