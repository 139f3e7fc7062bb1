WITH RECURSIVE nodes AS (
    SELECT resource_key, partition_name FROM resources WHERE alive
), ties AS (
    SELECT unnest([resource_key, target_key]) AS one, unnest([target_key, resource_key]) AS other
    FROM links
    WHERE resource_key IN (SELECT resource_key FROM nodes) AND target_key IN (SELECT resource_key FROM nodes)
), labelled (resource_key, group_key) USING KEY (resource_key) AS (
    SELECT resource_key, resource_key FROM nodes
    UNION ALL
    SELECT other, min(labelled.group_key)
    FROM labelled JOIN ties ON one = labelled.resource_key
    JOIN recurring.labelled AS known ON known.resource_key = other AND labelled.group_key < known.group_key
    GROUP BY other
)
SELECT resource_key, group_key, count(*) OVER whole AS group_size,
       count(DISTINCT partition_name) OVER whole AS partition_count
FROM labelled JOIN nodes USING (resource_key)
WINDOW whole AS (PARTITION BY group_key)
