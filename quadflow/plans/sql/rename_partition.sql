SELECT seq, regexp_replace(resource_key, '^store:maps(/|$)', 'store:atlas\1') AS resource_key, commit_ts, op,
       renamed[1] AS s, renamed[2] AS p, renamed[3] AS o, renamed[4] AS g, moved
FROM (
    SELECT *, regexp_matches(resource_key, '^store:maps(/|$)') AS moved, [s, p, o, g] AS terms,
           [regexp_replace(term, '^<store:maps([/#>])', '<store:atlas\1') FOR term IN [s, p, o, g]] AS renamed
    FROM entries
)
WHERE moved OR renamed <> terms
