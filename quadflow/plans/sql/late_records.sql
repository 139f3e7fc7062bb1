WITH refreshes AS (
    SELECT DISTINCT resource_key, window_end AS covered_at FROM windowed WHERE arrived_at < window_end
)
SELECT seq, windowed.resource_key, window_start, epoch_us(arrived_at) - epoch_us(window_end) AS late_micros, covered_at
FROM windowed ASOF LEFT JOIN refreshes ON refreshes.resource_key = windowed.resource_key AND arrived_at < covered_at
WHERE arrived_at >= window_end
