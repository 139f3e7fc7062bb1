WITH known AS (
    SELECT entries.* FROM entries JOIN cache_files USING (resource_key)
    WHERE commit_ts <= written_at AND nquads IS NOT NULL AND md5(nquads) NOT IN (SELECT text_id FROM bad_texts)
), expected AS (
    SELECT resource_key, s, p, o, g FROM known GROUP BY ALL HAVING last(op ORDER BY commit_ts, seq) = 'A'
    UNION
    SELECT resource_key, '<' || resource_key || '>', '<http://vocab.example/dc#modified>',
           strftime(max(commit_ts), '"%Y-%m-%dT%H:%M:%SZ"^^<http://vocab.example/xsd#dateTime>'),
           '<http://vocab.example/srv#PreferServerManaged>'
    FROM known
    GROUP BY resource_key
), cached AS (
    SELECT resource_key, s, p, o, g FROM cache_files JOIN text_quads ON text_id = md5(nquads)
)
SELECT *, 'missing' AS problem FROM (SELECT * FROM expected EXCEPT SELECT * FROM cached)
UNION ALL
SELECT *, 'extra' FROM (SELECT * FROM cached EXCEPT SELECT * FROM expected)
