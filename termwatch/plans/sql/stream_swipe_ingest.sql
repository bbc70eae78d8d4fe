-- uses: dated_swipes
SELECT day AS swipe_date,
    CASE WHEN guid IS NULL THEN 'no_guid' WHEN day IS NULL THEN 'bad_date' WHEN clock IS NULL THEN 'bad_time'
         WHEN guid IN (SELECT lower(guid) FROM identity_map WHERE student_id IS NOT NULL) THEN 'accepted'
         ELSE 'unmapped' END AS outcome,
    count(*) AS swipe_count, min(swipe_id) AS first_id, max(swipe_id) AS last_id
FROM dated_swipes
GROUP BY 1, 2
