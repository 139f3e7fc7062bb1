SELECT regexp_extract(resource_key, '^[^:]*:([^/]*)', 1) AS partition_name, g, p, count(*) AS quad_count,
       count(DISTINCT resource_key) AS resource_count, count(DISTINCT s) AS subject_count,
       count(DISTINCT o) AS object_count, count(*) FILTER (o[1] = '"') AS literal_count,
       list_sort(list_distinct(list(nullif(lower(regexp_extract(o, '^".*"@([A-Za-z0-9-]+)$', 1)), '')))) AS languages
FROM held
GROUP BY ALL
