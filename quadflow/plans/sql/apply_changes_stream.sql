SELECT seq, resource_key, ts, payload, (SELECT count(*) FROM yielded WHERE yielded.seq = judged.seq) AS entry_count
FROM judged
WHERE reason IS NULL
