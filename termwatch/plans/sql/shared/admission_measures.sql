-- uses: admission_timeline
SELECT target_id,
    count(DISTINCT a.year_enrollment) AS num_unique_enrollment_year,
    count(*) FILTER (a.enrolled = 'Да') AS num_times_enrolled,
    count(*) FILTER (a.enrolled = 'Нет') AS num_times_not_enrolled,
    sum(gap_days)::DOUBLE AS total_time_spent_days,
    sum(gap_days) / count(*) AS avg_time_spent_days,
    max(a.age_at_enrollment) FILTER (is_latest) AS age_at_enrollment,
    coalesce(max(a.country) FILTER (is_latest), ' ') AS country,
    max(a.enrolled) FILTER (is_latest) AS enrolled,
    max(a.mean_grade) FILTER (is_latest) AS mean_grade,
    string_agg(concat(subject_1, ' ', subject_2, ' ', subject_3, ' '), '' ORDER BY admission_id) AS subjects,
    string_agg(concat(a.spec_name, ' '), '' ORDER BY admission_id) AS spec_name
FROM target_applications a
JOIN admission_timeline USING (target_id, admission_id)
GROUP BY target_id
HAVING count(a.enrolled) > 0
