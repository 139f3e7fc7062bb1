WITH typed AS (
    SELECT resource_key, s, p, o, g, regexp_extract(o, '^"(.*)"', 1) AS text,
           regexp_extract(o, '^".*"\^\^<http://vocab\.example/xsd#(\w+)>$', 1) AS datatype,
           regexp_replace(text[11:], '(Z|[+-](0\d|1[0-3]):[0-5]\d|[+-]14:00)$', '') AS clock,
           regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text[:4] <> '0000'
               AND try_cast(text[:10] AS DATE) IS NOT NULL AS has_date
    FROM held
)
SELECT resource_key, s, p, o, g, datatype
FROM typed
WHERE NOT CASE datatype
    WHEN 'integer' THEN regexp_full_match(text, '[+-]?\d+')
    WHEN 'decimal' THEN regexp_full_match(text, '[+-]?\d*\.?\d*') AND regexp_matches(text, '\d')
    WHEN 'boolean' THEN text IN ('true', 'false', '1', '0')
    WHEN 'date' THEN has_date AND clock = ''
    WHEN 'dateTime' THEN has_date AND regexp_full_match(clock, 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
END
