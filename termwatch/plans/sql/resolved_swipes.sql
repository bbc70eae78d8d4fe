-- uses: dated_swipes
SELECT swipe_id, s.guid, student_id, day AS swipe_date, swiped_at, building_type, direction, access
FROM dated_swipes s
JOIN identity_map m ON lower(m.guid) = s.guid
