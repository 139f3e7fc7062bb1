WITH commits AS (
    SELECT DISTINCT resource_key, commit_ts FROM change_log SEMI JOIN routes USING (resource_key)
)
SELECT commits.resource_key, commit_ts, sent_at AS notified_at, epoch_us(sent_at) - epoch_us(commit_ts) AS lag_micros,
       CASE WHEN lag_micros IS NULL THEN 'never' WHEN lag_micros <= 60000000 THEN 'prompt' ELSE 'delayed' END AS status
FROM commits ASOF LEFT JOIN sent_events ON sent_events.resource_key = commits.resource_key AND commit_ts <= sent_at
