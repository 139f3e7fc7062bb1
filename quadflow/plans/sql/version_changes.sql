SELECT resource_key, commit_ts AS version_ts, op, s, p, o, g
FROM (SELECT resource_key, s, p, o, g, commit_ts, arg_max(op, seq) AS op FROM entries WHERE NOT is_member GROUP BY ALL)
QUALIFY op <> lag(op, 1, 'D') OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts)
