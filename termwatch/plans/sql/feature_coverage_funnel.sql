-- uses: known_students, academic_measures, presence_measures, admission_measures
WITH steps AS (
    SELECT unnest(['attestation', 'movement', 'static']) AS family, target_id, 1 AS step FROM targets
    UNION ALL SELECT family, target_id, 2 FROM known_students JOIN targets USING (student_id)
    UNION ALL SELECT 'attestation', target_id, 3 FROM target_results
    UNION ALL SELECT 'static', target_id, 3 FROM target_applications
    UNION ALL SELECT 'attestation', target_id, 4 FROM academic_measures
    UNION ALL SELECT 'movement', target_id, 4 FROM presence_measures
    UNION ALL SELECT 'static', target_id, 4 FROM admission_measures)
SELECT family, cohort, outcome, count(*) AS target_rows, count(*) FILTER (is_dropout = 1) AS dropouts,
    count(*) / sum(count(*)) OVER (PARTITION BY family, cohort) AS "share"
FROM (
    SELECT family, target_id, ['no_history', 'none_in_window', 'incomplete', 'kept'][max(step)] AS outcome
    FROM steps GROUP BY family, target_id)
JOIN targets USING (target_id)
GROUP BY family, cohort, outcome
