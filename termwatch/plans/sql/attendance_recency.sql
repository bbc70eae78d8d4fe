-- uses: resolved_swipes
WITH active AS (
    SELECT DISTINCT target_id, cohort, end_date::DATE - swipe_date AS age
    FROM targets JOIN resolved_swipes USING (student_id)
    WHERE swipe_date::TIMESTAMP > global_start_date AND swipe_date::TIMESTAMP < end_date),
runs AS (
    SELECT *, age - lag(age) OVER by_age - 1 AS absence, age - row_number() OVER by_age AS run
    FROM active
    WINDOW by_age AS (PARTITION BY target_id ORDER BY age))
SELECT target_id, cohort, count(*) AS active_days, count(*) FILTER (age <= 7) AS active_7,
    count(*) FILTER (age <= 30) AS active_30, count(*) FILTER (age <= 90) AS active_90,
    min(age)::INT AS days_since_last, coalesce(max(absence), 0)::INT AS longest_absence,
    max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY target_id, run) AS streak FROM runs)
GROUP BY target_id, cohort
