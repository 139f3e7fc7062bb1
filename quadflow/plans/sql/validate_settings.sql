WITH general AS (
    SELECT profile,
           coalesce(max(setting_value) FILTER (setting_name = 'store.aggregateSeconds'), '1') AS written,
           bool_or(setting_name IN ('store.partitions.data', 'store.partitions.baseUrl')) AS nameless
    FROM app_settings
    GROUP BY ALL
), listed AS (
    SELECT profile,
           list(partition_name ORDER BY partition_name) FILTER (data_root || base_url IS NOT NULL) AS whole,
           list(partition_name ORDER BY partition_name) FILTER (data_root || base_url IS NULL) AS halves
    FROM partitions
    GROUP BY ALL
)
SELECT profile,
       CASE WHEN aggregate_seconds IS NULL THEN 'bad_interval' WHEN nameless THEN 'bad_name'
            WHEN halves IS NOT NULL THEN 'misaligned' ELSE 'ok' END AS status,
       aggregate_seconds, coalesce(whole, []) AS partitions, coalesce(halves, []) AS one_sided
FROM (
    SELECT *, if(regexp_full_match(written, '[+-]?[0-9]+'), try_cast(written AS BIGINT), NULL) AS aggregate_seconds
    FROM general
)
LEFT JOIN listed USING (profile)
