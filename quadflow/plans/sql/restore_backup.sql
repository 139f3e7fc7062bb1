SELECT resource_key, commit_ts, row_number() OVER (block ORDER BY seq) AS entry_no, op, s, p, o, g
FROM entries
WINDOW block AS (PARTITION BY resource_key, commit_ts)
QUALIFY bool_and(regexp_full_match(
    concat_ws(' ', s, p, o, g), '({iri}|{blank}) {iri} ({iri}|{blank}|{literal}) ({iri}|{blank})'
)) OVER block
