SELECT node AS resource_key, origin AS ancestor_key, distance FROM paths WHERE node <> origin
