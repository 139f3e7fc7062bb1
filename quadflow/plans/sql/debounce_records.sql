SELECT resource_key, window_start, count(*) OVER (PARTITION BY resource_key, window_start) AS record_count, seq, payload
FROM windowed
QUALIFY row_number() OVER (PARTITION BY resource_key, window_start ORDER BY ts, seq) = 1
