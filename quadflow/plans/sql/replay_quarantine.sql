SELECT seq, resource_key, reason AS old_reason, if(is_applied, 'applied', reason) AS outcome,
       count(*) FILTER (is_applied AND g = topic_graph) AS entry_count
FROM (
    SELECT *, reason = 'no_partition'
        AND resource_key IN (SELECT resource_key FROM profile_routes WHERE profile = 'planned') AS is_applied
    FROM judged
    WHERE reason IS NOT NULL
)
LEFT JOIN text_quads USING (text_id)
GROUP BY ALL
