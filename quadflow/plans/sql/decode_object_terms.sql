WITH kinds AS (
    SELECT o, count(*) AS entry_count,
           CASE WHEN regexp_full_match(o, '{iri}') THEN 'iri' WHEN regexp_full_match(o, '{blank}') THEN 'blank'
                WHEN regexp_full_match(o, '{literal}') THEN 'literal' ELSE 'invalid' END AS kind
    FROM entries
    GROUP BY ALL
), written AS (
    SELECT *, CASE kind WHEN 'iri' THEN o[2:-2] WHEN 'blank' THEN o[3:]
                        WHEN 'literal' THEN regexp_extract(o, '^"(.*)"', 1) END AS content
    FROM kinds
)
SELECT o, kind,
       CASE WHEN content = '' THEN '' ELSE array_to_string([
           CASE WHEN piece[1] <> '\' THEN piece
                WHEN length(piece) = 2
                    THEN translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
                WHEN ('0x' || piece[3:])::BIGINT BETWEEN 55296 AND 57343 OR ('0x' || piece[3:])::BIGINT > 1114111
                    THEN chr(65533)
                ELSE chr(('0x' || piece[3:])::INTEGER) END
           FOR piece IN regexp_extract_all(content, '\\u.{4}|\\U.{8}|\\.|[^\\]+')
       ], '') END AS lexical,
       if(kind = 'literal', nullif(lower(regexp_extract(o, '"@([^"]*)$', 1)), ''), NULL) AS lang,
       if(kind = 'literal' AND ends_with(o, '>'), regexp_extract(o, '"\^\^<([^"]*)>$', 1), NULL) AS datatype,
       entry_count
FROM written
