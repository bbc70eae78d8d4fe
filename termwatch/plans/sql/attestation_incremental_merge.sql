-- uses: stream_attestation_features
WITH old_results AS (
    SELECT target_id, r.*, test_type = 'Зачет' AND grade IS DISTINCT FROM 'Не выбрал' AS is_credit
    FROM targets t
    JOIN (
        SELECT DISTINCT * EXCLUDE (src_file) FROM dated_assessments
        WHERE src_file < (SELECT max(src_file) FROM assessments)) r
        ON r.student_id = t.student_id AND period > global_start_date AND period < end_date),
-- Counts never fall, so one of them has changed exactly when their sum has.
earlier AS (
    SELECT target_id,
        sum(CASE grade WHEN 'отлично' THEN 5 WHEN 'хорошо' THEN 4 WHEN 'удовлетворительно' THEN 3
                       WHEN 'неудовлетворительно' THEN 2 ELSE 0 END) FILTER (test_type = 'Экзамен')
            / count(*) FILTER (test_type = 'Экзамен') AS previous_gpa,
        count(*) FILTER (is_credit AND chosen IN ('Да', 'Нет'))
        + count(*) FILTER (is_credit AND has_choice IN ('Да', 'Нет'))
        + count(*) FILTER (grade IN (
            'отлично', 'хорошо', 'удовлетворительно', 'зачтено', 'академическая разница',
            'неудовлетворительно', 'Не зачтено', 'Неявка', 'Не выбрал'))
        + count(*) FILTER (test_type IN (
            'Экзамен', 'Зачет', 'Дифференцированный зачет', 'Государственный экзамен', 'Контрольная работа',
            'Курсовая работа', 'Курсовой проект', 'Реферат', 'Выпускная квалификационная работа')) AS counted
    FROM old_results
    GROUP BY target_id
    HAVING previous_gpa IS NOT NULL AND count(grade) > 0
        AND count(chosen) FILTER (is_credit) > 0 AND count(has_choice) FILTER (is_credit) > 0),
later AS (
    SELECT target_id, list_sum(list_value(*COLUMNS(* EXCLUDE (target_id, gpa, zachot_gpa)))) AS counted
    FROM academic_measures)
SELECT target_id, cohort,
    CASE WHEN earlier.counted IS NULL THEN 'inserted' WHEN earlier.counted < later.counted THEN 'updated'
         ELSE 'unchanged' END AS change,
    previous_gpa, f.* EXCLUDE (target_id, cohort)
FROM stream_attestation_features f
JOIN later USING (target_id)
LEFT JOIN earlier USING (target_id)
