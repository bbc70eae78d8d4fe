-- uses: results
SELECT *, rank() OVER (PARTITION BY study_year ORDER BY failure_rate DESC) AS failure_rank
FROM (
    SELECT study_year, discipline, count(*) AS results, count(*) FILTER (fails) AS failures,
        count(*) FILTER (grade = 'Неявка') AS absences, count(DISTINCT student_id) AS students,
        count(DISTINCT student_id) FILTER (fails) AS failing_students, failures / count(*) AS failure_rate
    FROM results
    WHERE (passes OR fails) AND study_year IS NOT NULL AND discipline IS NOT NULL
    GROUP BY study_year, discipline)
