-- uses: numeric_features
WITH cells AS (
    SELECT cohort, feature, is_dropout, coalesce(amount, -1e30) AS value
    FROM numeric_features JOIN targets USING (target_id)
    WHERE family = 'attestation' AND is_dropout IN (0, 1)),
counts AS (
    SELECT cohort, feature, value, count(*) AS n, sum(is_dropout) AS dropouts, n - dropouts AS stayers
    FROM cells
    GROUP BY ALL),
ranked AS (
    SELECT *, (lag(value) OVER rising + value) / 2 AS halfway,
        dropouts + lag(dropouts) OVER rising > 0 AND stayers + lag(stayers) OVER rising > 0 AS is_boundary,
        floor(((sum(n) OVER rising - n) / sum(n) OVER whole + (row_number() OVER rising - 1) / count(*) OVER whole)
            / 2 * 31) AS stretch
    FROM counts
    WINDOW whole AS (PARTITION BY cohort, feature), rising AS (PARTITION BY cohort, feature ORDER BY value)),
areas AS (
    SELECT cohort, feature,
        sum(a.dropouts * b.stayers * (sign(a.value - b.value) + 1) / 2) / sum(a.dropouts * b.stayers) AS auc
    FROM counts a JOIN counts b USING (cohort, feature)
    GROUP BY ALL)
SELECT cohort, feature, auc, (row_number() OVER (PARTITION BY cohort, feature ORDER BY stretch) - 1)::INT AS bin,
    min(halfway) AS border
FROM ranked JOIN areas USING (cohort, feature)
WHERE is_boundary
GROUP BY cohort, feature, auc, stretch
