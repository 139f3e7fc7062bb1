SELECT links.resource_key, target_key, if(target.last_commit IS NULL, 'unknown', 'deleted') AS status,
       count(*) AS link_count, target.last_commit AS target_last_commit,
       (holder.partition_name = regexp_extract(target_key, '^store:([^/]*)', 1)) IS NOT TRUE AS cross_partition
FROM links
JOIN resources AS holder ON holder.resource_key = links.resource_key
LEFT JOIN resources AS target ON target.resource_key = target_key
WHERE holder.alive AND target.alive IS NOT TRUE
GROUP BY ALL
