-- uses: swipe_dwell_timeline
SELECT *
FROM (
    SELECT target_id, building_type AS most_visited, count(*) AS most_visited_freq
    FROM swipe_dwell_timeline
    GROUP BY target_id, building_type
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY count(*) DESC, building_type) = 1)
JOIN (
    SELECT target_id,
        count(*) FILTER (building_type = 'Academic Building') AS freq_academic_building,
        count(*) FILTER (building_type = 'Cultural Centre') AS freq_cultural_centre,
        count(*) FILTER (building_type = 'Hostel') AS freq_hostel,
        count(*) FILTER (building_type = 'Library') AS freq_library,
        count(*) FILTER (building_type = 'Main Building') AS freq_main_building,
        count(*) FILTER (building_type = 'Sport Complex') AS freq_sport_complex,
        sum(if(building_type = 'Academic Building', dwell_seconds, 0)) / 3600 AS total_time_academic_building,
        sum(if(building_type = 'Cultural Centre', dwell_seconds, 0)) / 3600 AS total_time_cultural_center,
        sum(if(building_type = 'Hostel', dwell_seconds, 0)) / 1 AS total_time_hostel,
        sum(if(building_type = 'Library', dwell_seconds, 0)) / 3600 AS total_time_library,
        sum(if(building_type = 'Main Building', dwell_seconds, 0)) / 3600 AS total_time_main_building,
        sum(if(building_type = 'Sport Complex', dwell_seconds, 0)) / 3600 AS total_time_sport
    FROM swipe_dwell_timeline GROUP BY target_id) USING (target_id)
