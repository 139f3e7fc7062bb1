WITH versions AS (
    SELECT resource_key, commit_ts AS version_ts,
           row_number() OVER (PARTITION BY resource_key ORDER BY commit_ts) AS version_no
    FROM entries
    WHERE NOT is_member
    GROUP BY resource_key, commit_ts
), contents AS (
    SELECT resource_key, version_ts, version_no, s, p, o, g
    FROM versions JOIN entries USING (resource_key)
    WHERE NOT is_member AND commit_ts <= version_ts
    GROUP BY ALL
    HAVING last(op ORDER BY commit_ts, seq) = 'A'
)
SELECT resource_key, version_ts, s, p, o, g,
       lag(version_no, 1, -1) OVER (PARTITION BY resource_key, s, p, o, g ORDER BY version_no) < version_no - 1
           AS is_new
FROM contents
