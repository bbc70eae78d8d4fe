WITH listed (column_name, words) AS (VALUES
    ('test_type', ['Экзамен', 'Зачет', 'Дифференцированный зачет', 'Государственный экзамен', 'Контрольная работа',
                   'Курсовая работа', 'Курсовой проект', 'Реферат', 'Выпускная квалификационная работа']),
    ('grade', ['отлично', 'хорошо', 'удовлетворительно', 'зачтено', 'академическая разница',
               'неудовлетворительно', 'Не зачтено', 'Неявка', 'Не выбрал']),
    ('building', ['Общежитие', 'Главный корпус', 'Научная Библиотека', 'Центр Культуры', 'Спорт.Корпус']),
    ('has_choice', ['Да', 'Нет']),
    ('chosen', ['Да', 'Нет']),
    ('enrolled', ['Да', 'Нет'])),
seen (source, column_name, "value") AS (
    SELECT 'assessments', unnest(['test_type', 'grade', 'has_choice', 'chosen']),
        unnest([test_type, grade, has_choice, chosen]) FROM assessments
    UNION ALL SELECT 'swipes', 'building', building FROM swipes
    UNION ALL SELECT 'admissions', 'enrolled', enrolled FROM admissions)
SELECT source, column_name, "value", row_count,
    [word FOR word IN words
     IF strip_accents(lower(replace(word, ' ', ''))) = strip_accents(lower(replace("value", ' ', '')))][1] AS spelt_like
FROM (SELECT *, count(*) AS row_count FROM seen GROUP BY ALL)
JOIN listed USING (column_name)
WHERE NOT list_contains(words, "value")
