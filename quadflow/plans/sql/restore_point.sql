SELECT resource_key, s, p, o, g, op_then AS op, changed_at
FROM (
    SELECT resource_key, s, p, o, g, max(commit_ts) AS changed_at, last(op ORDER BY commit_ts, seq) AS op_now,
           coalesce(last(op ORDER BY commit_ts, seq) FILTER (commit_ts <= TIMESTAMP '2024-02-19'), 'D') AS op_then
    FROM entries
    GROUP BY ALL
)
WHERE op_then <> op_now
