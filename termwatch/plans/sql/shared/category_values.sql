SELECT target_id, cohort, is_dropout,
    unnest(['level', 'department', 'education_form', 'spec_code', 'financing', 'edu_year', 'last_event']) AS column_name,
    unnest([level, department, education_form, spec_code, financing, edu_year::VARCHAR, last_event]) AS category
FROM targets
