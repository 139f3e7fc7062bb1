WITH net AS (
    SELECT resource_key, window_start, concat_ws(' ', s, p, o, g) AS quad, last(op ORDER BY commit_ts, seq) AS op
    FROM yielded
    GROUP BY ALL
)
SELECT resource_key, window_start, record_count,
       coalesce(list(quad ORDER BY quad) FILTER (op = 'A'), []) AS added,
       coalesce(list(quad ORDER BY quad) FILTER (op = 'D'), []) AS deleted
FROM (SELECT resource_key, window_start, count(*) AS record_count FROM judged WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN net USING (resource_key, window_start)
GROUP BY ALL
