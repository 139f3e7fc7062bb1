WITH daily AS (
    SELECT resource_key, s, p, o, commit_ts::DATE AS commit_day, last(op ORDER BY commit_ts, seq) = 'A' AS present
    FROM entries
    WHERE g = '<http://vocab.example/ldp#PreferContainment>'
    GROUP BY ALL
), steps AS (
    SELECT resource_key, commit_day, count(*) FILTER (present AND NOT was_present) AS gained,
           count(*) FILTER (was_present AND NOT present) AS lost
    FROM (
        SELECT *, lag(present, 1, false) OVER (PARTITION BY resource_key, s, p, o ORDER BY commit_day) AS was_present
        FROM daily
    )
    GROUP BY ALL
)
SELECT resource_key, commit_day,
       (sum(gained - lost) OVER (PARTITION BY resource_key ORDER BY commit_day))::BIGINT AS size_after, gained, lost
FROM steps
