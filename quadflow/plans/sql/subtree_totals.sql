SELECT origin AS resource_key, count(*) AS descendant_count, count(*) FILTER (alive) AS existing_count,
       coalesce(sum(quads), 0)::BIGINT AS state_quads, max(distance) AS height, max(last_commit) AS last_change
FROM paths
LEFT JOIN resources ON resources.resource_key = node
LEFT JOIN (SELECT resource_key AS node, count(*) AS quads FROM held GROUP BY ALL) USING (node)
WHERE node <> origin
GROUP BY origin
