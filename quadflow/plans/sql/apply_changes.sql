SELECT seq, resource_key, partition_name, commit_ts, op, s, p, o, g FROM yielded
