WITH RECURSIVE below (resource_key, distance, deleted_ancestor) USING KEY (resource_key) AS (
    SELECT resource_key, 0::BIGINT, resource_key FROM resources WHERE NOT alive
    UNION ALL
    SELECT child, min(below.distance) + 1, min(below.deleted_ancestor)
    FROM below JOIN edges ON parent = below.resource_key
    ANTI JOIN rooted ON rooted.resource_key = child
    ANTI JOIN recurring.below AS seen ON seen.resource_key = child
    GROUP BY child
)
SELECT below.*, (SELECT count(*) FROM edges WHERE child = below.resource_key) AS parent_count
FROM below JOIN resources USING (resource_key)
WHERE alive
