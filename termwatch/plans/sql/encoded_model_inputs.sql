-- uses: category_values, tokens
WITH categories AS (
    SELECT *, list_position(
        ['level', 'department', 'education_form', 'spec_code', 'financing', 'edu_year', 'last_event'],
        column_name) AS place
    FROM category_values),
texts AS (
    SELECT target_id, column_name, list_filter(string_split_regex(text, '[ \t\n\r]'), lambda w: w <> '') AS words
    FROM (SELECT *, unnest(['profile', 'events']) AS column_name, unnest([profile, events]) AS text FROM targets)),
held AS (
    FROM targets JOIN (
        SELECT target_id, column_name AS part, 'category' AS kind, [category] AS value FROM categories
        UNION ALL
        SELECT target_id, a.column_name || ' & ' || b.column_name, 'category', [a.category, b.category]
        FROM categories a JOIN categories b USING (target_id)
        WHERE a.place < b.place
        UNION ALL
        SELECT target_id, column_name || ' words', 'words', [token]
        FROM texts LEFT JOIN tokens USING (target_id, column_name)
        UNION ALL
        SELECT DISTINCT target_id, column_name || ' word pairs', 'pairs', [words[place] || ' ' || words[place + 1]]
        FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS place FROM texts)) USING (target_id)),
effects AS (
    SELECT target_id, cohort, part, kind, value,
        count(*) FILTER (is_dropout IN (0, 1)) OVER own AS n,
        trunc((count(*) FILTER (is_dropout = 1) OVER own - n * dropouts / greatest(labelled, 1)) / (n + 5) / 1e-6) AS e
    FROM held JOIN (
        SELECT cohort, count(*) FILTER (is_dropout IN (0, 1)) AS labelled, count(*) FILTER (is_dropout = 1) AS dropouts
        FROM targets
        GROUP BY cohort) USING (cohort)
    WINDOW own AS (PARTITION BY cohort, part, value))
SELECT target_id, cohort, if(kind = 'category', part, part || ': ' || summary) AS input, amount AS value
FROM (
    SELECT target_id, cohort, part, kind, unnest(['sum', 'highest', 'lowest', 'count']) AS summary,
        unnest([sum(e), max(e), min(e), count(value[1])]) AS amount
    FROM effects
    GROUP BY target_id, cohort, part, kind)
WHERE summary = 'sum' OR kind = 'words' OR (kind = 'pairs' AND summary <> 'count')
