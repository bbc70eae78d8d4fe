-- uses: movement_features
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY target_id))::INT AS "position",
    target_id, most_visited, most_visited_freq
FROM movement_features
QUALIFY "position" <= 5
