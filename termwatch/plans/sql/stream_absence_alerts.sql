-- uses: resolved_swipes
SELECT * FROM (
    SELECT *, (coalesce(returned_on, (SELECT max(day) FROM dated_swipes)) - last_seen)::INT AS gap_days
    FROM (
        SELECT student_id, swipe_date AS last_seen,
            lead(swipe_date) OVER (PARTITION BY student_id ORDER BY swipe_date) AS returned_on
        FROM resolved_swipes
        WHERE student_id IS NOT NULL AND swipe_date IS NOT NULL))
WHERE gap_days > 14
