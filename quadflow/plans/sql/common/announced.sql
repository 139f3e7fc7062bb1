-- The accepted change records, each with the event that would describe it.
SELECT seq, ts, arrived_at, resource_key, window_start, external_id,
       count(s) AS quad_count, list_sort(list_distinct(list(g))) AS graphs,
       json_object(
           'id', external_id, 'partition', partition_name, 'graphs', graphs, 'quad_count', quad_count
       )::VARCHAR AS body
FROM judged LEFT JOIN text_quads USING (text_id)
WHERE reason IS NULL
GROUP BY seq, ts, arrived_at, resource_key, window_start, external_id, partition_name
