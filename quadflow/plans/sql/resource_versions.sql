WITH commits AS (
    SELECT resource_key, commit_ts, count(*) FILTER (NOT is_member AND op = 'A') AS adds,
           count(*) FILTER (NOT is_member AND op = 'D') AS deletes
    FROM entries
    GROUP BY ALL
), versions AS (
    SELECT resource_key, commit_ts AS version_ts, row_number() OVER in_time AS version_no,
           lead(commit_ts) OVER in_time AS valid_until, adds, deletes
    FROM commits
    WHERE adds + deletes > 0
    WINDOW in_time AS (PARTITION BY resource_key ORDER BY commit_ts)
)
SELECT *, (
    SELECT count(*) FROM commits
    WHERE commits.resource_key = versions.resource_key AND commit_ts > version_ts
      AND commit_ts < coalesce(valid_until, 'infinity')
) AS member_commits
FROM versions
