SELECT DISTINCT * FROM (
    SELECT target_id, cohort, is_dropout, column_name, unnest(string_split_regex(words, '[ \t\n\r]')) AS token
    FROM (SELECT *, unnest(['profile', 'events']) AS column_name, unnest([profile, events]) AS words FROM targets))
WHERE token <> ''
