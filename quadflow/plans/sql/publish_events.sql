SELECT seq, resource_key, external_id, count(s) AS quad_count, snapshot_quads,
       json_object(
           'id', external_id, 'partition', partition_name,
           'graphs', list_sort(list_distinct(list(g))), 'quad_count', count(s)
       )::VARCHAR AS body
FROM cache_records
JOIN routes USING (resource_key)
JOIN (SELECT resource_key, count(*) AS snapshot_quads FROM snapshots GROUP BY ALL) USING (resource_key)
LEFT JOIN text_quads ON text_id = md5(payload)
WHERE payload IS NOT NULL AND md5(payload) NOT IN (SELECT text_id FROM bad_texts)
GROUP BY seq, resource_key, external_id, partition_name, snapshot_quads
