SELECT resource_key, s, p, o, g, commit_ts AS added_at
FROM entries
WHERE commit_ts <= TIMESTAMP '2024-02-01'
QUALIFY row_number() OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts DESC, seq DESC) = 1 AND op = 'A'
