SELECT resource_key,
       CASE WHEN last_commit IS NULL THEN 'no_log' WHEN NOT is_cached THEN 'uncached'
            WHEN unseen_commits > 0 THEN 'stale' ELSE 'fresh' END AS status,
       written_at, last_commit, unseen_commits
FROM (
    SELECT resource_key, written_at, nquads IS NOT NULL AND summary IS NOT NULL AS is_cached,
           max(commit_ts) AS last_commit,
           count(DISTINCT commit_ts) FILTER (written_at IS NULL OR commit_ts > written_at) AS unseen_commits
    FROM change_log FULL JOIN cache_files USING (resource_key)
    GROUP BY ALL
)
SEMI JOIN routes USING (resource_key)
