-- uses: category_values
SELECT target_id, cohort,
    max(encoded) FILTER (column_name = 'level') AS level_encoded,
    max(encoded) FILTER (column_name = 'department') AS department_encoded,
    max(encoded) FILTER (column_name = 'education_form') AS education_form_encoded,
    max(encoded) FILTER (column_name = 'spec_code') AS spec_code_encoded,
    max(encoded) FILTER (column_name = 'financing') AS financing_encoded,
    max(encoded) FILTER (column_name = 'edu_year') AS edu_year_encoded,
    max(encoded) FILTER (column_name = 'last_event') AS last_event_encoded
FROM (
    SELECT *, (sum(is_dropout) OVER so_far - is_dropout + 0.5)::DOUBLE / count(*) OVER so_far AS encoded
    FROM category_values
    WHERE is_dropout IN (0, 1)
    WINDOW so_far AS (PARTITION BY cohort, column_name, category ORDER BY target_id))
GROUP BY target_id, cohort
