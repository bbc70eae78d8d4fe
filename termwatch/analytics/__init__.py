"""Reports on assessment results, campus presence, admissions and dropout."""
