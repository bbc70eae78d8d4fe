-- uses: target_results
WITH credits AS (SELECT * FROM target_results WHERE test_type = 'Зачет' AND grade IS DISTINCT FROM 'Не выбрал')
SELECT *
FROM (
    SELECT target_id,
        count(*) FILTER (chosen = 'Да') AS chosen_subject_zachot,
        count(*) FILTER (chosen = 'Нет') AS not_chosen_subject_zachot
    FROM credits WHERE chosen IS NOT NULL GROUP BY target_id)
JOIN (
    SELECT target_id,
        count(*) FILTER (has_choice = 'Да') AS optional_subject_zachot,
        count(*) FILTER (has_choice = 'Нет') AS not_optional_subject
    FROM credits WHERE has_choice IS NOT NULL GROUP BY target_id) USING (target_id)
JOIN (SELECT target_id, avg(credit) AS zachot_gpa FROM credits GROUP BY target_id) USING (target_id)
JOIN (
    SELECT target_id, sum(points) / count(*) AS gpa
    FROM target_results WHERE test_type = 'Экзамен' GROUP BY target_id) USING (target_id)
JOIN (
    SELECT target_id,
        count(*) FILTER (grade = 'отлично') AS excellent,
        count(*) FILTER (grade = 'хорошо') AS good,
        count(*) FILTER (grade = 'удовлетворительно') AS satisfactory,
        count(*) FILTER (grade = 'зачтено') AS passed,
        count(*) FILTER (grade = 'академическая разница') AS academic_diff,
        count(*) FILTER (grade = 'неудовлетворительно') AS unsatisfactory,
        count(*) FILTER (grade = 'Не зачтено') AS not_passed,
        count(*) FILTER (grade = 'Неявка') AS absent,
        count(*) FILTER (grade = 'Не выбрал') AS not_chosen
    FROM target_results WHERE grade IS NOT NULL GROUP BY target_id) USING (target_id)
JOIN (
    SELECT target_id,
        count(*) FILTER (test_type = 'Экзамен') AS exam,
        count(*) FILTER (test_type = 'Зачет') AS zachot,
        count(*) FILTER (test_type = 'Дифференцированный зачет') AS diff_zachot,
        count(*) FILTER (test_type = 'Государственный экзамен') AS state_exam,
        count(*) FILTER (test_type = 'Контрольная работа') AS test,
        count(*) FILTER (test_type = 'Курсовая работа') AS course_work,
        count(*) FILTER (test_type = 'Курсовой проект') AS course_project,
        count(*) FILTER (test_type = 'Реферат') AS abstract,
        count(*) FILTER (test_type = 'Выпускная квалификационная работа') AS thesis
    FROM target_results GROUP BY target_id) USING (target_id)
