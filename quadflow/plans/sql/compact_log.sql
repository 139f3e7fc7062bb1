SELECT seq, resource_key, commit_ts, op, s, p, o, g
FROM (SELECT *, commit_ts > TIMESTAMP '2024-02-12' AS is_recent FROM entries)
QUALIFY is_recent
    OR row_number() OVER (PARTITION BY resource_key ORDER BY commit_ts DESC, seq DESC) = 1
    OR op = 'A'
        AND row_number() OVER (PARTITION BY resource_key, s, p, o, g, is_recent ORDER BY commit_ts DESC, seq DESC) = 1
