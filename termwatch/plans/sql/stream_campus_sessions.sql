-- uses: dated_swipes
WITH gaps AS (
    SELECT *, date_diff('second', lag(swiped_at) OVER (PARTITION BY guid ORDER BY swiped_at), swiped_at) AS gap
    FROM dated_swipes
    WHERE guid IS NOT NULL AND swiped_at IS NOT NULL)
SELECT guid, min(swiped_at) AS first_at, max(swiped_at) AS last_at, count(*) AS swipe_count,
    count(DISTINCT building_type)::INT AS building_types
FROM (SELECT *, sum(if(gap > 4 * 3600, 1, 0)) OVER (PARTITION BY guid ORDER BY swiped_at) AS spell FROM gaps)
GROUP BY guid, spell
