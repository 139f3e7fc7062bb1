WITH events AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END AS is_object FROM sent_events
), members AS (
    SELECT seq, key, value ->> '$' AS text
    FROM events, json_each(if(is_object, body, '{}'))
    QUALIFY row_number() OVER (PARTITION BY seq, key ORDER BY id DESC) = 1 AND type = 'VARCHAR'
), readable AS (
    SELECT seq, max(text) FILTER (key = 'id') AS event_id, max(text) FILTER (key = 'object') AS target
    FROM members
    GROUP BY ALL
    HAVING event_id IS NOT NULL AND target IS NOT NULL
)
SELECT seq, event_id, target, external_id AS expected,
       CASE WHEN event_id IS NULL THEN 'bad_body'
            WHEN row_number() OVER (PARTITION BY event_id ORDER BY sent_at, seq) > 1 THEN 'repeat'
            WHEN external_id IS NULL THEN 'no_partition' WHEN target <> external_id THEN 'wrong_target'
            ELSE 'ok' END AS status
FROM events LEFT JOIN readable USING (seq) LEFT JOIN routes USING (resource_key)
