SELECT resource_key, nullif(regexp_extract(resource_key, '^[^:]*:([^/]*)', 1), '') AS partition_name,
       external_id IS NOT NULL AS routable, starts_with(resource_key, 'store:') AS in_domain,
       storage_dir, external_id, count(*) AS record_count
FROM change_records LEFT JOIN routes USING (resource_key) LEFT JOIN storage_dirs USING (resource_key)
WHERE resource_key IS NOT NULL
GROUP BY ALL
