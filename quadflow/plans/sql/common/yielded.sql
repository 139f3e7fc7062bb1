-- The log entries that accepted change records yield.
SELECT seq, resource_key, ts AS commit_ts, op, s, p, o, g, partition_name, arrived_at, window_start
FROM judged JOIN text_quads USING (text_id)
WHERE reason IS NULL AND g = topic_graph
