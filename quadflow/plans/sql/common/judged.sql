-- The change records with their topic's graph and op, their window, and the reason why the live profile rejects them.
SELECT record.*, md5(payload) AS text_id, partition_name, external_id, first_bad_line, bad_lines,
       if(topic LIKE 'containment.%', '<http://vocab.example/ldp#PreferContainment>',
          '<http://vocab.example/ldp#PreferMembership>') AS topic_graph,
       if(topic LIKE '%.add', 'A', 'D') AS op,
       time_bucket(INTERVAL 4 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       CASE WHEN payload IS NULL THEN 'null_value' WHEN bad_lines > 0 THEN 'bad_quads'
            WHEN partition_name IS NULL THEN 'no_partition' END AS reason
FROM change_records AS record
LEFT JOIN routes USING (resource_key)
LEFT JOIN bad_texts ON bad_texts.text_id = md5(payload)
