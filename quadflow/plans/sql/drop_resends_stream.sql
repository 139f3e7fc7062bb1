SELECT seq, topic, ts, arrived_at, resource_key, payload
FROM change_records
WHERE arrived_at <= ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY topic, ts, resource_key, payload ORDER BY arrived_at, seq) = 1
