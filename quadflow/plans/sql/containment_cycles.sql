SELECT there.origin AS resource_key, min(there.node) AS group_key, count(*) AS group_size,
       bool_or(there.node = there.origin AND there.distance = 1) AS contains_itself
FROM paths AS there JOIN paths AS back ON back.origin = there.node AND back.node = there.origin
GROUP BY ALL
