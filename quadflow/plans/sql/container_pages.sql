SELECT parent AS container_key, child AS child_key, preceding // 50 + 1 AS page_no, preceding % 50 + 1 AS page_position,
       (child_count + 49) // 50 AS page_count, child_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY parent ORDER BY child) - 1 AS preceding,
           count(*) OVER (PARTITION BY parent) AS child_count
    FROM edges
)
