WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY resource_key ORDER BY arrived_at, seq) + INTERVAL 4 SECOND
        AS follows_gap
    FROM windowed
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY resource_key ORDER BY arrived_at, seq) AS burst
    FROM marked
)
SELECT resource_key, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       max(arrived_at) + INTERVAL 4 SECOND AS refresh_at, count(*) AS record_count,
       last(seq ORDER BY arrived_at, seq) AS last_seq
FROM numbered
GROUP BY resource_key, burst
