-- The existing resources that an existing root reaches through existing resources only, breadth first.
WITH RECURSIVE walk (resource_key, depth, root_key) USING KEY (resource_key) AS (
    SELECT resource_key, 0::BIGINT, resource_key FROM resources WHERE alive AND is_root
    UNION ALL
    SELECT child, min(walk.depth) + 1, min(walk.root_key)
    FROM walk JOIN edges ON parent = walk.resource_key
    JOIN resources ON resources.resource_key = child AND alive
    ANTI JOIN recurring.walk AS seen ON seen.resource_key = child
    GROUP BY child
)
SELECT * FROM walk
