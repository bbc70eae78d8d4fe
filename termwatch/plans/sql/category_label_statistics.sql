-- uses: category_values
SELECT cohort, column_name, category,
    (row_number() OVER (PARTITION BY cohort, column_name ORDER BY count(*) DESC, category NULLS LAST) - 1)::INT
        AS category_index,
    count(*) AS row_count, sum(is_dropout)::BIGINT AS dropouts, (dropouts + 0.5)::DOUBLE / (row_count + 1) AS encoded
FROM category_values
WHERE is_dropout IN (0, 1)
GROUP BY cohort, column_name, category
