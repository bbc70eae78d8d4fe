-- uses: academic_measures
SELECT * FROM (SELECT target_id, cohort FROM targets) JOIN academic_measures USING (target_id)
