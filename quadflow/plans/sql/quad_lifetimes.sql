WITH outcomes AS (
    SELECT resource_key, s, p, o, g, commit_ts, arg_max(op, seq) AS op FROM entries GROUP BY ALL
), flips AS (
    SELECT * FROM outcomes
    QUALIFY op <> lag(op, 1, 'D') OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts)
)
SELECT resource_key, s, p, o, g, commit_ts AS valid_from,
       lead(commit_ts) OVER (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts) AS valid_to
FROM flips
QUALIFY op = 'A'
