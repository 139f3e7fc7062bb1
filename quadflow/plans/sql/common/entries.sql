-- The stored log without repeated rows. `about_self` marks the quads whose subject is the resource that holds them.
SELECT DISTINCT *, s = '<' || resource_key || '>' AS about_self,
       g IN ('<http://vocab.example/ldp#PreferContainment>', '<http://vocab.example/ldp#PreferMembership>') AS is_member
FROM change_log
