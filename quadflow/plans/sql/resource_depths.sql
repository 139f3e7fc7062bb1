SELECT resource_key, depth, root_key FROM resources LEFT JOIN rooted USING (resource_key) WHERE alive
