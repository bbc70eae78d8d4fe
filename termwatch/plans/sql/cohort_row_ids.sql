SELECT target_id, cohort, row_number() OVER (PARTITION BY cohort ORDER BY target_id) - 1 AS id, student_id FROM targets
