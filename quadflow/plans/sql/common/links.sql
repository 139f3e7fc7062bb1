-- The links of the state, with the key that each leads to.
SELECT resource_key, split_part(o[2:-2], '#', 1) AS target_key
FROM held
WHERE g = '<http://vocab.example/srv#PreferUserManaged>' AND starts_with(o, '<store:')
