WITH described AS (
    SELECT resource_key,
           max(o[2:-2]) FILTER (is_type AND g = '<http://vocab.example/srv#PreferServerManaged>') AS model,
           list(o[2:-2]) FILTER (is_type AND by_user) AS types,
           max(o[2:-2]) FILTER (p = '<http://vocab.example/ldp#inbox>' AND by_user) AS inbox
    FROM (
        SELECT *, p = '<http://vocab.example/rdf#type>' AS is_type,
               g = '<http://vocab.example/srv#PreferUserManaged>' AS by_user
        FROM held
    )
    WHERE about_self AND starts_with(o, '<')
    GROUP BY ALL
)
SELECT resource_key, model, list_sort(coalesce(types, [])) AS types, inbox,
       list_sort(list_distinct(list(if(is_member, NULL, commit_ts)))) AS generated_at, max(commit_ts) AS modified
FROM entries LEFT JOIN described USING (resource_key)
GROUP BY ALL
