-- uses: observations, academic_measures
SELECT * FROM observations JOIN academic_measures USING (target_id)
