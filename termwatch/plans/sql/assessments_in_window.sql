-- uses: target_results
SELECT * EXCLUDE (start_date, copies, points, passes, fails, credit) FROM target_results
