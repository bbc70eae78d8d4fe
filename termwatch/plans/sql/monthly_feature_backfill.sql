-- uses: results, resolved_swipes, applications
WITH cut_offs AS (
    SELECT * FROM (
        SELECT target_id, cohort, student_id, global_start_date, start_date,
            unnest(generate_series(date_trunc('month', start_date)::TIMESTAMP, end_date, INTERVAL 1 MONTH)) AS cut_off
        FROM targets)
    WHERE cut_off > start_date)
SELECT target_id, cut_off::DATE AS as_of, cohort, coalesce(exams, 0) AS exams, gpa, coalesce(failures, 0) AS failures,
    coalesce(swipe_count, 0) AS swipe_count, coalesce(applied, 0) AS applications
FROM cut_offs
LEFT JOIN (
    SELECT target_id, cut_off, count(*) FILTER (test_type = 'Экзамен') AS exams,
        sum(points) FILTER (test_type = 'Экзамен') / exams AS gpa, count(*) FILTER (fails) AS failures
    FROM cut_offs JOIN results USING (student_id)
    WHERE period > global_start_date AND period < cut_off
    GROUP BY target_id, cut_off) USING (target_id, cut_off)
LEFT JOIN (
    SELECT target_id, cut_off, count(*) AS swipe_count
    FROM cut_offs JOIN resolved_swipes USING (student_id)
    WHERE swipe_date::TIMESTAMP > global_start_date AND swipe_date::TIMESTAMP < cut_off
    GROUP BY target_id, cut_off) USING (target_id, cut_off)
LEFT JOIN (
    SELECT target_id, cut_off, count(*) AS applied
    FROM cut_offs JOIN applications USING (student_id)
    WHERE office_enrollment_date <= cut_off
    GROUP BY target_id, cut_off) USING (target_id, cut_off)
