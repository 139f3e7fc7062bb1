-- The shortest path of one or more edges between any two keys, also from a key back to itself, breadth first.
WITH RECURSIVE walk (origin, node, distance) USING KEY (origin, node) AS (
    SELECT parent, child, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT walk.origin, child, walk.distance + 1
    FROM walk JOIN edges ON parent = walk.node
    ANTI JOIN recurring.walk AS seen ON seen.origin = walk.origin AND seen.node = child
)
SELECT * FROM walk
