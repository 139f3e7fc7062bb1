SELECT resource_key, window_start, fired_at, count(*) OVER (PARTITION BY resource_key, window_start) AS record_count,
       seq, payload
FROM (
    SELECT *, min(arrived_at) OVER (PARTITION BY resource_key, window_start) + INTERVAL 4 SECOND AS fired_at
    FROM windowed
    WHERE arrived_at < window_end + INTERVAL 1 HOUR
)
WHERE arrived_at < fired_at
QUALIFY row_number() OVER (PARTITION BY resource_key, window_start ORDER BY ts, seq) = 1
