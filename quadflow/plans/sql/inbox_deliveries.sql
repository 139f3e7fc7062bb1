WITH events AS (
    SELECT DISTINCT seq, resource_key, sent_at FROM sent_events
), inboxes AS (
    SELECT events.seq, o[2:-2] AS inbox
    FROM events JOIN entries USING (resource_key)
    WHERE commit_ts <= sent_at AND about_self AND o[1] = '<' AND p = '<http://vocab.example/ldp#inbox>'
      AND g = '<http://vocab.example/srv#PreferUserManaged>'
    GROUP BY ALL
    HAVING last(op ORDER BY commit_ts, entries.seq) = 'A'
), versions AS (
    SELECT DISTINCT resource_key, commit_ts AS version_ts FROM entries WHERE NOT is_member
)
SELECT seq, events.resource_key, sent_at, max(inbox) AS inbox, version_ts
FROM events JOIN inboxes USING (seq)
ASOF JOIN versions ON versions.resource_key = events.resource_key AND sent_at >= version_ts
GROUP BY ALL
