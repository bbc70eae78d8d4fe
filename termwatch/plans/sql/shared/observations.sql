SELECT * EXCLUDE (start_date, global_start_date) REPLACE (coalesce(profile, ' ') AS profile),
    month(start_date)::INT AS start_date_month,
    day(start_date)::INT AS start_date_day,
    month(global_start_date)::INT AS global_start_date_month,
    day(global_start_date)::INT AS global_start_date_day
FROM targets
