-- Each block with its time, which is null unless the block is complete. `shape` has one letter per line.
SELECT file_path, block,
       CASE WHEN regexp_full_match(shape, '\?Bq*C') THEN try_cast(regexp_extract(
           header,
           '^H modified "(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)Z"'
               || '\^\^<http://vocab\.example/xsd#dateTimeStamp> \.$',
           1
       ) AS TIMESTAMP) END AS commit_ts
FROM (
    SELECT file_path, block, arg_min(line, line_no) AS header,
           string_agg(
               CASE WHEN line = 'TX .' THEN 'B' WHEN line = 'TC .' THEN 'C' WHEN g IS NOT NULL THEN 'q' ELSE '?' END,
               '' ORDER BY line_no
           ) AS shape
    FROM journal_lines
    GROUP BY ALL
)
