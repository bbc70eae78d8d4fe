-- uses: building_visits
WITH stays AS (
    SELECT *, entered_at::DATE AS visit_date FROM building_visits
    WHERE left_at > entered_at AND left_at::DATE = entered_at::DATE),
at_entries AS (
    SELECT a.building, a.visit_date, a.entry_id, a.entered_at, a.stay_seconds, count(*) AS inside
    FROM stays a
    JOIN stays b ON b.building = a.building AND b.visit_date = a.visit_date
        AND b.entered_at <= a.entered_at AND a.entered_at < b.left_at
    GROUP BY ALL)
SELECT building, visit_date, count(*) AS visits, sum(stay_seconds)::BIGINT AS person_seconds,
    max(inside) AS peak_occupancy, first(entered_at ORDER BY inside DESC, entered_at) AS peak_at
FROM at_entries
GROUP BY building, visit_date
