SELECT * FROM (
    SELECT target_id,
        unnest([
            CASE WHEN student_id IS NULL THEN 'no_student' END,
            CASE WHEN global_start_date IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'missing_date' END,
            CASE WHEN global_start_date >= end_date THEN 'empty_window' END,
            CASE WHEN is_dropout IS NULL OR is_dropout NOT IN (0, 1) THEN 'no_label' END,
            CASE WHEN (level || department || education_form || spec_code || financing || edu_year || last_event) IS NULL
                 THEN 'missing_category' END,
            CASE WHEN student_id IS NOT NULL AND occurrence > 1 THEN 'repeated_student' END]) AS "rule",
        cohort
    FROM (SELECT *, row_number() OVER (PARTITION BY cohort, student_id ORDER BY target_id) AS occurrence FROM targets))
WHERE "rule" IS NOT NULL
