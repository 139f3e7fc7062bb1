WITH parents AS (
    SELECT child AS resource_key, count(*) AS total, min(parent) AS first_parent, bool_or(alive IS NOT TRUE) AS has_dead
    FROM edges LEFT JOIN resources ON resources.resource_key = parent
    GROUP BY child
), problems AS (
    SELECT resource_key, unnest([
        CASE WHEN alive AND NOT is_root AND total IS NULL THEN 'orphan' END,
        CASE WHEN alive IS NOT TRUE AND total > 0 THEN 'dangling' END,
        CASE WHEN alive AND has_dead THEN 'dead_parent' END,
        CASE WHEN total > 1 THEN 'many_parents' END
    ]) AS problem, coalesce(total, 0) AS parent_count, first_parent
    FROM resources FULL JOIN parents USING (resource_key)
)
SELECT * FROM problems WHERE problem IS NOT NULL
