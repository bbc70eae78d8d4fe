-- uses: dated_swipes
SELECT from_type, to_type, count(*) AS moves, count(DISTINCT guid) AS passes, sum(took) / count(*) AS mean_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS "share"
FROM (
    SELECT guid, building_type AS from_type, lead(building_type) OVER in_day AS to_type,
        date_diff('second', swiped_at, lead(swiped_at) OVER in_day) AS took
    FROM dated_swipes
    WHERE guid IS NOT NULL AND swiped_at IS NOT NULL
    WINDOW in_day AS (PARTITION BY guid, day ORDER BY swiped_at, swipe_id))
WHERE from_type <> to_type
GROUP BY from_type, to_type
