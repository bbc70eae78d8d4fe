-- uses: observations, presence_measures
SELECT * FROM observations JOIN presence_measures USING (target_id)
