-- The containment edges of the state.
SELECT resource_key AS parent, o[2:-2] AS child
FROM held
WHERE about_self AND o LIKE '<%>' AND p = '<http://vocab.example/ldp#contains>'
  AND g = '<http://vocab.example/ldp#PreferContainment>'
