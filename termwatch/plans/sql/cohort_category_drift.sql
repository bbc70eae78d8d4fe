-- uses: category_values
WITH counts AS (SELECT cohort, column_name, category, count(*) AS n FROM category_values GROUP BY ALL),
shares AS (
    SELECT s.cohort, v.column_name, v.category, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / s.total AS part
    FROM (SELECT cohort, column_name, sum(n) AS total FROM counts GROUP BY ALL) s
    JOIN (SELECT DISTINCT column_name, category FROM counts) v USING (column_name)
    LEFT JOIN counts c
        ON c.cohort = s.cohort AND c.column_name = v.column_name AND c.category IS NOT DISTINCT FROM v.category)
SELECT a.cohort AS base_cohort, b.cohort, a.column_name, sum(abs(a.part - b.part)) / 2 AS distance,
    count(*) FILTER (a.n = 0 AND b.n > 0) AS unseen_values, sum(if(a.n = 0, b.n, 0))::BIGINT AS unseen_rows
FROM shares a
JOIN shares b ON a.column_name = b.column_name AND a.category IS NOT DISTINCT FROM b.category AND a.cohort <> b.cohort
GROUP BY ALL
