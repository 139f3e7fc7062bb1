-- The texts that are not well-formed N-Quads.
SELECT text_id, min(line_no) AS first_bad_line, count(*) AS bad_lines
FROM file_lines ANTI JOIN statements USING (line)
WHERE NOT regexp_full_match(line, '[ \t]*(#.*)?')
GROUP BY ALL
