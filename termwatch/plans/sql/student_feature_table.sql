-- uses: observations, academic_measures, presence_measures, admission_measures
SELECT *
FROM observations
LEFT JOIN academic_measures USING (target_id)
LEFT JOIN presence_measures USING (target_id)
LEFT JOIN admission_measures USING (target_id)
WHERE gpa IS NOT NULL OR most_visited IS NOT NULL OR subjects IS NOT NULL
