-- The cache after a run in the old vocabulary, with its names moved. That equals a run on the moved tables as long as
-- these do not use the new names already.
WITH commits AS (
    SELECT resource_key, count(DISTINCT commit_ts) FILTER (NOT is_member) AS version_count FROM entries GROUP BY ALL
), stated AS (
    SELECT *, p = '<http://vocab.example/rdf#type>' AS is_type,
           g = '<http://vocab.example/srv#PreferUserManaged>' AS by_user,
           if(op = 'A' AND s = '<' || resource_key || '>' AND o[1] = '<', (o[2:-2])
               .regexp_replace('^http://vocab\.example/ldp#', 'http://www.w3.org/ns/ldp#')
               .regexp_replace('^http://vocab\.example/rdf#', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#')
               .regexp_replace('^http://vocab\.example/rdfs#', 'http://www.w3.org/2000/01/rdf-schema#')
               .regexp_replace('^http://vocab\.example/dc#', 'http://purl.org/dc/terms/')
               .regexp_replace('^http://vocab\.example/xsd#', 'http://www.w3.org/2001/XMLSchema#')
               .regexp_replace('^store:', 'repo:'), NULL) AS iri
    FROM deciding
)
SELECT regexp_replace(resource_key, '^store:', 'repo:') AS resource_key, external_id,
       max(iri) FILTER (is_type AND g = '<http://vocab.example/srv#PreferServerManaged>') AS model,
       list_sort(list_distinct(list(if(is_type AND by_user, iri, NULL)))) AS types,
       max(iri) FILTER (p = '<http://vocab.example/ldp#inbox>' AND by_user) AS inbox,
       coalesce(max(version_count), 0) AS version_count,
       count(*) FILTER (op = 'A' AND g = '<http://vocab.example/ldp#PreferContainment>') AS contained,
       count(*) FILTER (op = 'A' AND g = '<http://vocab.example/ldp#PreferMembership>') AS members,
       concat_ws(
           ' ', '<' || regexp_replace(resource_key, '^store:', 'repo:') || '>', '<http://purl.org/dc/terms/modified>',
           strftime(max(commit_ts), '"%Y-%m-%dT%H:%M:%SZ"^^<http://www.w3.org/2001/XMLSchema#dateTime>'),
           '<http://vocab.example/srv#PreferServerManaged>'
       ) AS modified_quad
FROM stated
JOIN (SELECT DISTINCT resource_key, external_id FROM judged WHERE reason IS NULL) USING (resource_key)
LEFT JOIN commits USING (resource_key)
GROUP BY resource_key, external_id
