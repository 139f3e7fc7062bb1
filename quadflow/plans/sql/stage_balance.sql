SELECT coalesce(regexp_extract(resource_key, '^[^:]*:([^/]*)', 1), '') AS partition_name, count(*) AS received,
       count(reason) AS rejected, 0::BIGINT AS dropped, count(*) FILTER (reason IS NULL AND NOT survives) AS merged,
       count(*) FILTER (survives AND NOT has_log) AS withheld, count(*) FILTER (survives AND has_log) AS announced,
       0::BIGINT AS lost, 0::BIGINT AS doubled
FROM (
    SELECT resource_key, reason, resource_key IN (SELECT resource_key FROM deciding) AS has_log,
           reason IS NULL AND row_number() OVER (PARTITION BY resource_key, window_start, reason) = 1 AS survives
    FROM judged
)
GROUP BY 1
