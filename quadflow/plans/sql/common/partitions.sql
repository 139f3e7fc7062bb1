-- Each profile's partitions with their two settings, either of which can be missing.
SELECT profile,
       regexp_extract(setting_name, '(?s)^store\.partitions\.(.*)\.(data|baseUrl)$', 1) AS partition_name,
       max(setting_value) FILTER (ends_with(setting_name, '.data')) AS data_root,
       max(setting_value) FILTER (ends_with(setting_name, '.baseUrl')) AS base_url
FROM app_settings
WHERE regexp_full_match(setting_name, '(?s)store\.partitions\..*\.(data|baseUrl)')
GROUP BY ALL
