WITH timely AS (
    SELECT * FROM yielded WHERE arrived_at <= commit_ts + INTERVAL 1 HOUR
)
SELECT added.seq AS add_seq, deleted.seq AS delete_seq, resource_key, s, p, o, g,
       epoch_us(deleted.commit_ts) - epoch_us(added.commit_ts) AS gap_micros,
       (deleted.arrived_at, deleted.seq) < (added.arrived_at, added.seq) AS overtaken
FROM timely AS added JOIN timely AS deleted USING (resource_key, s, p, o, g)
WHERE added.op = 'A' AND deleted.op = 'D' AND gap_micros BETWEEN 0 AND 4000000
