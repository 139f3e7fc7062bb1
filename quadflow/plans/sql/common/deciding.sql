-- The last entry of each resource and quad once the yielded entries have extended the stored log.
SELECT * FROM (
    SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM entries
    UNION ALL
    SELECT seq, resource_key, commit_ts, op, s, p, o, g FROM yielded
)
QUALIFY row_number() OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts DESC, seq DESC, op DESC) = 1
