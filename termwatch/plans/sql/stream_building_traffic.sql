-- uses: dated_swipes
SELECT building_type, date_trunc('hour', swiped_at) AS hour_start, count(*) AS swipe_count,
    count(*) FILTER (direction = 'Вход' AND access IS DISTINCT FROM 'Запрещён') AS entries,
    count(*) FILTER (direction = 'Выход' AND access IS DISTINCT FROM 'Запрещён') AS exits,
    count(*) FILTER (access = 'Запрещён') AS denied
FROM dated_swipes
WHERE swiped_at IS NOT NULL
GROUP BY ALL
