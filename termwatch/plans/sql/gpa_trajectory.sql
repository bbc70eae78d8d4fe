-- uses: results
WITH semesters AS (
    SELECT student_id, semester, count(*) AS exams, sum(points) / count(*) AS semester_gpa,
        sum(sum(points)) OVER so_far / sum(count(*)) OVER so_far AS cumulative_gpa,
        lag(sum(points) / count(*)) OVER so_far AS previous_gpa
    FROM results
    WHERE test_type = 'Экзамен' AND student_id IS NOT NULL AND semester IS NOT NULL
    GROUP BY student_id, semester
    WINDOW so_far AS (PARTITION BY student_id ORDER BY semester))
SELECT * EXCLUDE (run), (row_number() OVER (PARTITION BY student_id, run ORDER BY semester) - 1)::INT AS falling_streak
FROM (
    SELECT *, sum(if(semester_gpa < previous_gpa, 0, 1)) OVER (PARTITION BY student_id ORDER BY semester) AS run
    FROM semesters)
