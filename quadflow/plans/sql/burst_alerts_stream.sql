SELECT resource_key, window_start, count(*) AS record_count, count(*) FILTER (topic LIKE '%.delete') AS delete_count
FROM (
    SELECT resource_key, topic,
           time_bucket(INTERVAL 20 SECOND, arrived_at, TIMESTAMP '1970-01-01') - to_seconds(unnest([0, 20, 40]))
               AS window_start
    FROM change_records
    WHERE resource_key IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 10
