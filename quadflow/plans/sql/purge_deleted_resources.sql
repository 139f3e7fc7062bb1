WITH purged AS (
    SELECT resource_key, last_commit FROM resources WHERE NOT alive AND last_commit < TIMESTAMP '2024-02-12'
), remaining AS (
    SELECT resource_key AS holder, o FROM held ANTI JOIN purged USING (resource_key)
)
SELECT *, (SELECT count(*) FROM entries WHERE entries.resource_key = purged.resource_key) AS entry_count,
       resource_key IN (SELECT resource_key FROM cache_files) AS had_cache,
       (SELECT count(DISTINCT holder) FROM remaining WHERE o = '<' || resource_key || '>') AS still_referenced
FROM purged
