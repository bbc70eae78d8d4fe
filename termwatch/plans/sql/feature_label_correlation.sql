-- uses: numeric_features
SELECT family, feature, count(amount) AS row_count,
    avg(amount) FILTER (is_dropout = 1) AS dropout_mean,
    avg(amount) FILTER (is_dropout = 0) AS stayer_mean,
    CASE WHEN count(DISTINCT amount) > 1 AND dropout_mean IS NOT NULL AND stayer_mean IS NOT NULL
         THEN corr(amount, is_dropout) END AS correlation
FROM (
    SELECT * REPLACE (if(is_dropout IN (0, 1), amount, NULL) AS amount)
    FROM numeric_features LEFT JOIN targets USING (target_id))
GROUP BY family, feature
