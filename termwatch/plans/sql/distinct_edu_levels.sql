-- uses: target_applications
SELECT target_id, cohort, count(DISTINCT edu_level) AS num_unique_edu_level FROM target_applications GROUP BY ALL
