-- uses: observations, admission_measures
SELECT * FROM observations JOIN admission_measures USING (target_id)
