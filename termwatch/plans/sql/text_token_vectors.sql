-- uses: tokens
WITH vocabulary AS (
    SELECT column_name, token,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, token) - 1)::INT AS n
    FROM tokens WHERE is_dropout IN (0, 1) GROUP BY column_name, token)
SELECT target_id,
    coalesce(list(n ORDER BY n) FILTER (column_name = 'profile' AND n IS NOT NULL), []) AS profile_tokens,
    coalesce(list(n ORDER BY n) FILTER (column_name = 'events' AND n IS NOT NULL), []) AS events_tokens,
    (count(token) - count(n))::INT AS unseen_tokens
FROM targets
LEFT JOIN tokens USING (target_id)
LEFT JOIN vocabulary USING (column_name, token)
GROUP BY target_id
