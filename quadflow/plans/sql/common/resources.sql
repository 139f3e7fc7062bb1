-- Each resource that has a log, and whether it exists.
SELECT resource_key, max(commit_ts) AS last_commit,
       nullif(regexp_extract(resource_key, '^[^:]*:([^/]*)', 1), '') AS partition_name,
       regexp_full_match(resource_key, 'store:[^/]+') AS is_root,
       resource_key IN (
           SELECT resource_key FROM held
           WHERE about_self AND p = '<http://vocab.example/rdf#type>'
             AND g = '<http://vocab.example/srv#PreferServerManaged>'
       ) AS alive
FROM entries
GROUP BY resource_key
