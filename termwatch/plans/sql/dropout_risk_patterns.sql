WITH labelled AS (FROM targets WHERE is_dropout IN (0, 1)),
words AS (
    SELECT target_id, is_dropout, name, list_filter(string_split_regex(text, '[ \t\n\r]'), lambda w: w <> '') AS list
    FROM (SELECT *, unnest(['profile', 'events']) AS name, unnest([profile, events]) AS text FROM labelled)),
traits AS (
    FROM (
        SELECT target_id, is_dropout, unnest([
            'level=' || level, 'department=' || department, 'education_form=' || education_form,
            'spec_code=' || spec_code, 'financing=' || financing, 'edu_year=' || edu_year,
            'last_event=' || last_event]) AS trait
        FROM labelled
        UNION
        SELECT target_id, is_dropout, name || '=' || unnest(list) || ' ' || unnest(list[2:]) FROM words)
    WHERE trait IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY trait) >= greatest(20, (SELECT count(*) FROM labelled) // 100)),
baskets AS (SELECT is_dropout, list(trait ORDER BY trait) AS t FROM traits GROUP BY target_id, is_dropout),
singles AS (SELECT *, unnest(generate_series(1, len(t))) AS i FROM baskets),
pairs AS (SELECT *, unnest(generate_series(i + 1, len(t))) AS j FROM singles),
held AS (
    SELECT [t[i]] AS pattern, is_dropout FROM singles
    UNION ALL
    SELECT [t[i], t[j]], is_dropout FROM pairs
    UNION ALL
    SELECT [t[i], t[j], unnest(t[j + 1:])], is_dropout FROM pairs),
patterns AS (
    SELECT pattern, count(*) AS row_count, sum(is_dropout)::BIGINT AS dropouts, avg(is_dropout) AS dropout_rate
    FROM held
    GROUP BY pattern
    HAVING count(*) >= 20 AND 100 * count(*) >= (SELECT count(*) FROM labelled))
SELECT pattern[1] AS trait_1, pattern[2] AS trait_2, pattern[3] AS trait_3, row_count, dropouts, dropout_rate,
    coalesce(max(part_rate), (SELECT avg(is_dropout) FROM labelled)) AS best_part_rate
FROM (SELECT *, unnest(pattern) AS left_out FROM patterns)
LEFT JOIN (SELECT pattern AS part, dropout_rate AS part_rate FROM patterns)
    ON part = list_filter(pattern, lambda trait: trait <> left_out)
GROUP BY pattern, row_count, dropouts, dropout_rate
