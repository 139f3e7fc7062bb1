SELECT resource_key, window_start, external_id, count(*) AS record_count, first(body ORDER BY ts, seq) AS body
FROM announced
LEFT JOIN (SELECT resource_key, min(arrived_at) AS first_logged FROM yielded GROUP BY ALL) USING (resource_key)
WHERE arrived_at < window_start + INTERVAL 4 SECOND
  AND (resource_key IN (SELECT resource_key FROM change_log) OR first_logged < window_start + INTERVAL 4 SECOND)
GROUP BY ALL
