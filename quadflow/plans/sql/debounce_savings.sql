WITH tried AS (
    SELECT seq, resource_key, partition_name, ts, unnest([0, 1, 4, 10, 60])::BIGINT AS interval_seconds
    FROM aggregate_records JOIN routes USING (resource_key)
), placed AS (
    SELECT *, to_seconds(nullif(interval_seconds, 0)) AS length,
           epoch_us(time_bucket(length, ts, TIMESTAMP '1970-01-01') + length) AS window_end
    FROM tried
), refreshes AS (
    SELECT interval_seconds, partition_name, resource_key, coalesce(window_end, seq) AS slot, count(*) AS size,
           sum(coalesce(window_end - epoch_us(ts), 0)) AS waited
    FROM placed
    GROUP BY ALL
)
SELECT interval_seconds, partition_name, sum(size)::BIGINT AS record_count, count(*) AS refresh_count,
       1 - refresh_count / record_count AS saved_share, max(size) AS largest_group,
       sum(waited) / record_count / 1000000 AS mean_wait_seconds
FROM refreshes
GROUP BY interval_seconds, partition_name
