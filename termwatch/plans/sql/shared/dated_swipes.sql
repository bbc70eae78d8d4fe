SELECT swipe_id, lower(guid) AS guid, building, direction, access,
    CASE WHEN regexp_full_match(swipe_date, '(19|20|21)\d\d-\d\d-\d\d') THEN try_cast(swipe_date AS DATE) END AS day,
    CASE WHEN regexp_full_match(swipe_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_cast(swipe_time AS TIME) END AS clock,
    day + clock AS swiped_at,
    CASE building WHEN 'Общежитие' THEN 'Hostel' WHEN 'Главный корпус' THEN 'Main Building'
                  WHEN 'Научная Библиотека' THEN 'Library' WHEN 'Центр Культуры' THEN 'Cultural Centre'
                  WHEN 'Спорт.Корпус' THEN 'Sport Complex' ELSE 'Academic Building' END AS building_type
FROM swipes
