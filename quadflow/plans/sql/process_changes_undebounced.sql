SELECT seq, resource_key, external_id, quad_count, graphs, body FROM announced SEMI JOIN deciding USING (resource_key)
