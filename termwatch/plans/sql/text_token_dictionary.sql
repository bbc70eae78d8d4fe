-- uses: tokens
SELECT cohort, column_name, token,
    (row_number() OVER (PARTITION BY cohort, column_name ORDER BY count(*) DESC, token) - 1)::INT AS token_index,
    count(*) AS row_count, sum(is_dropout)::BIGINT AS dropouts
FROM tokens
WHERE is_dropout IN (0, 1)
GROUP BY cohort, column_name, token
