SELECT resource_key, commit_ts, row_number() OVER (PARTITION BY resource_key ORDER BY commit_ts) AS block_no,
       concat_ws(
           chr(10),
           strftime(commit_ts, 'H modified "%Y-%m-%dT%H:%M:%S.%fZ"^^<http://vocab.example/xsd#dateTimeStamp> .'),
           'TX .', string_agg(concat_ws(' ', op, s, p, o, g, '.'), chr(10) ORDER BY seq), 'TC .', ''
       ) AS block_text
FROM entries
GROUP BY resource_key, commit_ts
