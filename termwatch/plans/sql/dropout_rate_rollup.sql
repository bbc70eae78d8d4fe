SELECT (4 - grouping(cohort) - grouping(department) - grouping(level) - grouping(financing))::INT AS "depth",
    cohort, department, level, financing, count(*) AS target_rows, count(DISTINCT student_id) AS students,
    count(*) FILTER (is_dropout IN (0, 1)) AS labelled, count(*) FILTER (is_dropout = 1) AS dropouts,
    dropouts / nullif(labelled, 0) AS dropout_rate
FROM targets
GROUP BY ROLLUP (cohort, department, level, financing)
