-- The state, and each resource's quad for the time of its last commit.
SELECT resource_key, s, p, o, g FROM held
UNION
SELECT resource_key, '<' || resource_key || '>', '<http://vocab.example/dc#modified>',
       strftime(last_commit, '"%Y-%m-%dT%H:%M:%SZ"^^<http://vocab.example/xsd#dateTime>'),
       '<http://vocab.example/srv#PreferServerManaged>'
FROM resources
