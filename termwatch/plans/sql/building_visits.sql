-- uses: dated_swipes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY guid ORDER BY swiped_at, swipe_id) AS n
    FROM dated_swipes
    WHERE guid IS NOT NULL AND swiped_at IS NOT NULL AND access = 'Разрешён')
SELECT a.swipe_id AS entry_id, b.swipe_id AS exit_id, a.guid, a.building, a.building_type, a.swiped_at AS entered_at,
    b.swiped_at AS left_at, date_diff('second', a.swiped_at, b.swiped_at) AS stay_seconds
FROM numbered a
JOIN numbered b ON b.guid = a.guid AND b.n = a.n + 1 AND b.building = a.building
WHERE a.direction = 'Вход' AND b.direction = 'Выход'
