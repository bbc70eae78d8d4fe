-- uses: dated_assessments, resolved_swipes, applications
SELECT source, cohort,
    CASE WHEN moment IS NULL THEN 'undated'
         WHEN global_start_date IS NULL OR end_date IS NULL THEN 'no_window'
         WHEN moment > end_date THEN 'after_end' WHEN moment = end_date THEN 'on_end'
         WHEN moment < global_start_date THEN 'before_start' WHEN moment = global_start_date THEN 'on_start'
         ELSE 'inside' END AS "position",
    count(*) AS pairs, count(DISTINCT target_id) AS target_rows
FROM targets
JOIN (
    SELECT 'assessments' AS source, student_id, period AS moment FROM dated_assessments
    UNION ALL SELECT 'swipes', student_id, swipe_date::TIMESTAMP FROM resolved_swipes
    UNION ALL SELECT 'admissions', student_id, office_enrollment_date FROM applications) USING (student_id)
GROUP BY ALL
