WITH inspected AS (
    SELECT file_path, count(commit_ts) AS sound, count(*) - count(commit_ts) AS damaged,
           min(block) FILTER (commit_ts IS NULL) AS first_damaged_line, bool_or(commit_ts < latest) AS disordered
    FROM (SELECT *, max(commit_ts) OVER (PARTITION BY file_path ORDER BY block) AS latest FROM journal_blocks)
    GROUP BY ALL
), located AS (
    SELECT *, storage_dir || '/resource.rdfp' AS proper_path
    FROM journal_files LEFT JOIN storage_dirs USING (resource_key)
)
SELECT file_path, resource_key, proper_path,
       CASE WHEN proper_path IS NULL THEN 'unroutable' WHEN file_path = proper_path THEN 'proper'
            WHEN bool_or(file_path = proper_path) OVER (PARTITION BY resource_key) THEN 'copy'
            ELSE 'misplaced' END AS placement,
       if(journal IS NULL, NULL, coalesce(sound, 0)) AS complete_blocks,
       if(journal IS NULL, NULL, coalesce(damaged, 0)) AS damaged_blocks,
       first_damaged_line, coalesce(disordered, false) AS out_of_order
FROM located LEFT JOIN inspected USING (file_path)
