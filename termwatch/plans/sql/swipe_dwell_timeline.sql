-- uses: resolved_swipes
SELECT *,
    coalesce(date_diff('second', swiped_at, lead(swiped_at) OVER (PARTITION BY target_id ORDER BY seq)), 0)
        AS dwell_seconds
FROM (
    SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY swiped_at NULLS LAST, swipe_id) AS seq,
        swipe_id, swiped_at, building_type
    FROM targets JOIN resolved_swipes USING (student_id)
    WHERE swipe_date::TIMESTAMP > global_start_date AND swipe_date::TIMESTAMP < end_date)
