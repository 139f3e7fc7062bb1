WITH commits AS (
    SELECT resource_key, max(commit_ts) AS modified FROM deciding GROUP BY ALL
), stored AS (
    SELECT resource_key, s, p, o, g FROM deciding WHERE op = 'A'
    UNION
    SELECT resource_key, '<' || resource_key || '>', '<http://vocab.example/dc#modified>',
           strftime(modified, '"%Y-%m-%dT%H:%M:%SZ"^^<http://vocab.example/xsd#dateTime>'),
           '<http://vocab.example/srv#PreferServerManaged>'
    FROM commits
)
SELECT resource_key, window_start, external_id, count(*) AS record_count, snapshot_quads, modified,
       first(body ORDER BY ts, seq) AS body
FROM announced
JOIN commits USING (resource_key)
JOIN (SELECT resource_key, count(*) AS snapshot_quads FROM stored GROUP BY ALL) USING (resource_key)
GROUP BY ALL
