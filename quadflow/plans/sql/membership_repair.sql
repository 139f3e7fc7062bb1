WITH declared AS (
    SELECT resource_key AS parent, p, o FROM held
    WHERE about_self AND o[1] = '<' AND g = '<http://vocab.example/srv#PreferUserManaged>'
), direct AS (
    SELECT resource_key AS parent FROM held
    WHERE about_self AND p = '<http://vocab.example/rdf#type>' AND o = '<http://vocab.example/ldp#DirectContainer>'
      AND g = '<http://vocab.example/srv#PreferServerManaged>'
), expected AS (
    SELECT holder.o[2:-2] AS resource_key, holder.o AS s, relation.o AS p, '<' || child || '>' AS o
    FROM edges JOIN direct USING (parent)
    JOIN declared AS holder USING (parent) JOIN declared AS relation USING (parent)
    WHERE holder.p = '<http://vocab.example/ldp#membershipResource>'
      AND relation.p = '<http://vocab.example/ldp#hasMemberRelation>'
), present AS (
    SELECT resource_key, s, p, o FROM held WHERE g = '<http://vocab.example/ldp#PreferMembership>'
)
SELECT *, 'membership.add' AS topic FROM (SELECT * FROM expected EXCEPT SELECT * FROM present)
UNION ALL
SELECT *, 'membership.delete' FROM (SELECT * FROM present EXCEPT SELECT * FROM expected)
