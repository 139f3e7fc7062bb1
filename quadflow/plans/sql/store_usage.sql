WITH logged AS (
    SELECT resource_key, count(DISTINCT commit_ts) AS commits, count(*) AS size, sum(strlen(s || p || o || g)) AS bytes
    FROM entries
    GROUP BY ALL
), kept AS (
    SELECT resource_key, count(*) AS size, sum(strlen(s || p || o || g)) AS bytes FROM held GROUP BY ALL
)
SELECT coalesce(partition_name, '') AS partition_name, count(*) AS resource_count,
       count(*) FILTER (alive) AS existing_count, sum(commits)::BIGINT AS commit_count,
       sum(logged.size)::BIGINT AS entry_count, coalesce(sum(kept.size), 0)::BIGINT AS state_quads,
       sum(logged.bytes)::BIGINT AS log_bytes, coalesce(sum(kept.bytes), 0)::BIGINT AS state_bytes,
       max(logged.size) AS longest_log, first(resource_key ORDER BY logged.size DESC, resource_key) AS longest_log_key
FROM resources JOIN logged USING (resource_key) LEFT JOIN kept USING (resource_key)
GROUP BY ALL
