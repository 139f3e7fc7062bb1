SELECT partition_name, change_day,
       row_number() OVER (PARTITION BY partition_name, change_day ORDER BY record_count DESC, resource_key) AS place,
       resource_key, record_count, refresh_count,
       record_count / sum(record_count) OVER (PARTITION BY partition_name, change_day) AS day_share
FROM (
    SELECT partition_name, ts::DATE AS change_day, resource_key, count(*) AS record_count,
           count(DISTINCT time_bucket(INTERVAL 4 SECOND, ts, TIMESTAMP '1970-01-01')) AS refresh_count
    FROM change_records JOIN routes USING (resource_key)
    GROUP BY ALL
)
QUALIFY place <= 10
