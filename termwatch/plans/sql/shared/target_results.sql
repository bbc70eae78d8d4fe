-- uses: results
SELECT t.target_id, t.cohort, t.start_date, r.*
FROM targets t
JOIN results r ON r.student_id = t.student_id AND r.period > t.global_start_date AND r.period < t.end_date
