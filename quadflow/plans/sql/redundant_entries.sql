SELECT seq, resource_key, commit_ts, g,
       CASE WHEN op = 'A' THEN 'repeated_add' WHEN bool_or(op = 'A') OVER in_order THEN 'repeated_delete'
            ELSE 'never_added' END AS kind,
       lag(commit_ts) OVER in_order AS previous_ts
FROM entries
WINDOW in_order AS (PARTITION BY resource_key, s, p, o, g ORDER BY commit_ts, seq)
QUALIFY op = lag(op, 1, 'D') OVER in_order
