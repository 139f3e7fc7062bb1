SELECT seq, line_no, resource_key, s, p, o, g FROM change_records JOIN text_quads ON text_id = md5(payload)
