-- uses: presence_measures
SELECT * FROM (SELECT target_id, cohort FROM targets) JOIN presence_measures USING (target_id)
