SELECT guid, count(swipe_id) AS swipe_rows, count(student_id) AS map_rows, count(DISTINCT student_id) AS students,
    swipe_rows * map_rows AS resolved_rows,
    CASE WHEN map_rows = 0 THEN 'unmapped' WHEN students > 1 THEN 'shared' WHEN map_rows > 1 THEN 'repeated'
         WHEN swipe_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM (
    SELECT lower(guid) AS guid, swipe_id, NULL AS student_id FROM swipes
    UNION ALL
    SELECT lower(guid), NULL, student_id FROM identity_map)
WHERE guid IS NOT NULL
GROUP BY guid
