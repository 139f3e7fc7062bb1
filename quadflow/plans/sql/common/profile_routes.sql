-- Every key that occurs anywhere, once for each profile in which it is routable.
SELECT profile, resource_key, partition_name, data_root,
       if(starts_with(resource_key, 'store:'), base_url || resource_key[7:], resource_key) AS external_id
FROM (
    SELECT resource_key FROM change_records UNION SELECT resource_key FROM aggregate_records
    UNION SELECT resource_key FROM cache_records UNION SELECT resource_key FROM change_log
    UNION SELECT resource_key FROM journal_files UNION SELECT resource_key FROM cache_files
    UNION SELECT resource_key FROM sent_events UNION SELECT unnest([s, p, o, g])[2:-2] FROM change_log
)
JOIN partitions ON partition_name = nullif(regexp_extract(resource_key, '^[^:]*:([^/]*)', 1), '')
WHERE data_root IS NOT NULL AND base_url IS NOT NULL
