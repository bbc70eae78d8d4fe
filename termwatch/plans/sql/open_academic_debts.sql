-- uses: target_results
SELECT target_id, cohort, count(*) AS courses,
    count(*) FILTER (failed > 0 AND passed = 0) AS open_debts,
    count(*) FILTER (failed > 0 AND passed > 0) AS cleared_debts,
    max(failed) AS max_failures,
    min(first_failed) FILTER (passed = 0) AS oldest_debt_at
FROM (
    SELECT target_id, cohort, count(*) FILTER (fails) AS failed, count(*) FILTER (passes) AS passed,
        min(period) FILTER (fails) AS first_failed
    FROM target_results
    GROUP BY target_id, cohort, discipline, semester, test_type)
GROUP BY target_id, cohort
