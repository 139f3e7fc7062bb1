SELECT resource_key, s, p, o, g,
       last(op ORDER BY commit_ts, seq) AS op_by_time, last(seq ORDER BY commit_ts, seq) AS seq_by_time,
       last(op ORDER BY arrived_at, seq) AS op_by_arrival, last(seq ORDER BY arrived_at, seq) AS seq_by_arrival,
       count(*) AS entry_count
FROM yielded
GROUP BY ALL
HAVING op_by_time <> op_by_arrival
