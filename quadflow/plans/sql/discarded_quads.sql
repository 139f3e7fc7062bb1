SELECT topic, coalesce(g, '') AS graph_term, count(*) AS quad_count, count(DISTINCT seq) AS record_count,
       count(DISTINCT seq) FILTER (seq NOT IN (SELECT seq FROM yielded)) AS idle_records,
       count(DISTINCT resource_key) AS resource_count
FROM judged JOIN text_quads USING (text_id)
WHERE reason IS NULL AND g IS DISTINCT FROM topic_graph
GROUP BY topic, graph_term
