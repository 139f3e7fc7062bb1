WITH whole AS (
    SELECT resource_key, commit_ts, (commit_ts, 0, seq) AS place, op, s, p, o, g, false AS is_new FROM entries
    UNION ALL
    SELECT resource_key, commit_ts, (commit_ts, 1, line_no), op, s, p, o, g, commit_ts > TIMESTAMP '2024-02-01'
    FROM journal_entries JOIN storage_dirs USING (resource_key)
    WHERE file_path = storage_dir || '/resource.rdfp'
), quads AS (
    SELECT resource_key, is_after, s, p, o, g, arg_max(op, place) = 'A' AS is_held, count(*) FILTER (is_new) AS lines,
           max(max(commit_ts)) OVER (PARTITION BY resource_key, is_after) AS modified
    FROM whole JOIN (VALUES (false), (true)) AS eras (is_after) ON is_after OR NOT is_new
    GROUP BY resource_key, is_after, s, p, o, g
), described AS (
    SELECT resource_key, is_after, modified, sum(lines)::BIGINT AS appended,
           max(iri) FILTER (is_type AND by_server) AS model,
           list_sort(list_distinct(list(if(is_type AND by_user, iri, NULL)))) AS types,
           max(iri) FILTER (p = '<http://vocab.example/ldp#inbox>' AND by_user) AS inbox,
           1 + count(*) FILTER (is_held AND NOT (
               is_own AND by_server AND p = '<http://vocab.example/dc#modified>'
               AND o = strftime(modified, '"%Y-%m-%dT%H:%M:%SZ"^^<http://vocab.example/xsd#dateTime>')
           )) AS snapshot_quads
    FROM (
        SELECT *, s = '<' || resource_key || '>' AS is_own, if(is_held AND is_own AND o[1] = '<', o[2:-2], NULL) AS iri,
               p = '<http://vocab.example/rdf#type>' AS is_type,
               g = '<http://vocab.example/srv#PreferServerManaged>' AS by_server,
               g = '<http://vocab.example/srv#PreferUserManaged>' AS by_user
        FROM quads
    )
    GROUP BY resource_key, is_after, modified
)
SELECT resource_key, later.appended, later.model, later.types, later.inbox, later.modified, later.snapshot_quads,
       (later.model, later.types, later.inbox) IS DISTINCT FROM (earlier.model, earlier.types, earlier.inbox)
           AS summary_changed
FROM described AS later LEFT JOIN (FROM described WHERE NOT is_after) AS earlier USING (resource_key)
WHERE later.appended > 0
