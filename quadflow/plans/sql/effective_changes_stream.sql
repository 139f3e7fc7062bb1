SELECT yielded.seq, resource_key, yielded.op, s, p, o, g
FROM yielded LEFT JOIN held USING (resource_key, s, p, o, g)
QUALIFY yielded.op <> coalesce(
    lag(yielded.op) OVER (PARTITION BY resource_key, s, p, o, g ORDER BY arrived_at, yielded.seq), held.op, 'D'
)
