WITH documents AS (
    SELECT resource_key, summary, CASE WHEN json_valid(summary) THEN json_type(summary) = 'OBJECT' END AS is_object
    FROM cache_files
), members AS (
    SELECT resource_key, key, type, key IN ('type', 'generatedAtTime') AS is_list,
           if(type = 'ARRAY', json_extract(value, '$[*]'), [value]) AS items
    FROM documents, json_each(if(is_object, summary, '{}'))
    WHERE key IN ('@id', '@type', 'inbox', 'modified', 'type', 'generatedAtTime')
    QUALIFY row_number() OVER (PARTITION BY resource_key, key ORDER BY id DESC) = 1 AND type <> 'NULL'
), converted AS (
    SELECT *, [item ->> '$' FOR item IN items IF json_type(item) = 'VARCHAR'] AS texts, [
        try_cast(text[:-2] AS TIMESTAMP) FOR text IN texts
        IF regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
    ] AS times
    FROM members
), judged_members AS (
    SELECT resource_key,
           bool_or(
               is_list <> (type = 'ARRAY')
               OR len(items) <> if(key IN ('modified', 'generatedAtTime'), list_count(times), len(texts))
           ) AS has_bad_member,
           max(texts[1]) FILTER (key = '@id') AS id, max(texts[1]) FILTER (key = '@type') AS model,
           max(texts) FILTER (key = 'type') AS types, max(texts[1]) FILTER (key = 'inbox') AS inbox,
           max(times) FILTER (key = 'generatedAtTime') AS versions, max(times[1]) FILTER (key = 'modified') AS modified
    FROM converted
    GROUP BY ALL
)
SELECT resource_key,
       CASE WHEN summary IS NULL THEN 'missing' WHEN is_object IS NOT TRUE THEN 'bad_json'
            WHEN has_bad_member THEN 'bad_member' WHEN id IS DISTINCT FROM resource_key THEN 'wrong_id'
            ELSE 'ok' END AS status,
       if(status = 'ok', model, NULL) AS model,
       if(status = 'ok', list_sort(list_distinct(coalesce(types, []))), NULL) AS types,
       if(status = 'ok', inbox, NULL) AS inbox,
       if(status = 'ok', list_sort(list_distinct(coalesce(versions, []))), NULL) AS generated_at,
       if(status = 'ok', modified, NULL) AS modified
FROM documents LEFT JOIN judged_members USING (resource_key)
