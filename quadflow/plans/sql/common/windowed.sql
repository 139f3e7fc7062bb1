-- The keyed records of the aggregate topic with their windows of four seconds.
SELECT *, time_bucket(INTERVAL 4 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       window_start + INTERVAL 4 SECOND AS window_end
FROM aggregate_records
WHERE resource_key IS NOT NULL
