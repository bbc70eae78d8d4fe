-- uses: results, resolved_swipes
WITH sittings AS (
    SELECT student_id, period, count(*) AS exams, avg(points) AS gpa
    FROM results
    WHERE test_type = 'Экзамен'
    GROUP BY student_id, period)
SELECT student_id, period, exams, gpa,
    count(DISTINCT swipe_date) FILTER (is_recent) AS active_days, count(*) FILTER (is_recent) AS swipes
FROM (
    SELECT *, period::DATE - swipe_date BETWEEN 1 AND 7 AS is_recent
    FROM sittings JOIN resolved_swipes USING (student_id))
GROUP BY student_id, period, exams, gpa
HAVING period::DATE BETWEEN min(swipe_date) AND max(swipe_date)
