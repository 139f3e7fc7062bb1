-- The state: the last entry of each resource and quad, where that is an add.
SELECT * FROM entries
QUALIFY row_number() OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts DESC, seq DESC) = 1 AND op = 'A'
