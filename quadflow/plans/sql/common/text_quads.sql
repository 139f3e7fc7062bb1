-- The distinct quads of every well-formed text, with the first line that holds each.
SELECT text_id, s, p, o, g, min(line_no) AS line_no
FROM file_lines JOIN statements USING (line) ANTI JOIN bad_texts USING (text_id)
GROUP BY ALL
