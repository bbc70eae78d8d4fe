-- uses: results
SELECT * EXCLUDE (points, passes, fails, credit),
    CASE WHEN test_type = 'Экзамен' THEN points END AS exam_points,
    CASE WHEN test_type = 'Зачет' THEN credit END AS credit_points
FROM results
