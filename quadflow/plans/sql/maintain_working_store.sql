WITH first_run AS (
    SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM entries
    UNION
    SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM yielded WHERE arrived_at < TIMESTAMP '2024-03-11'
), ranked AS (
    SELECT *, commit_ts > TIMESTAMP '2024-03-04' AS is_recent,
           rank() OVER (PARTITION BY resource_key ORDER BY (commit_ts, seq, op) DESC) = 1 AS ends_resource,
           rank() OVER (PARTITION BY resource_key, s, p, o, g ORDER BY (commit_ts, seq, op) DESC) = 1 AS ends_quad,
           rank() OVER (PARTITION BY resource_key, s, p, o, g, is_recent ORDER BY (commit_ts, seq, op) DESC) = 1
               AS ends_era
    FROM first_run
), spared AS (
    SELECT resource_key FROM ranked GROUP BY ALL
    HAVING max(commit_ts) >= TIMESTAMP '2024-03-04' OR bool_or(
        ends_quad AND op = 'A' AND s = '<' || resource_key || '>' AND p = '<http://vocab.example/rdf#type>'
        AND g = '<http://vocab.example/srv#PreferServerManaged>'
    )
)
SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM ranked SEMI JOIN spared USING (resource_key)
WHERE is_recent OR ends_resource OR ends_era AND op = 'A'
UNION
SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM yielded WHERE arrived_at >= TIMESTAMP '2024-03-11'
