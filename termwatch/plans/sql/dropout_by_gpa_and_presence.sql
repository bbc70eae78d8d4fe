-- uses: student_feature_table
SELECT floor(gpa)::INT AS gpa_band, most_visited, (floor(mean_grade / 10) * 10)::BIGINT AS entrance_band,
    count(*) AS target_rows, sum(t.is_dropout)::BIGINT AS dropouts, sum(t.is_dropout) / count(*) AS dropout_rate
FROM targets t
LEFT JOIN student_feature_table USING (target_id)
WHERE t.is_dropout IN (0, 1)
GROUP BY ALL
