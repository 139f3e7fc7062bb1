-- The non-empty lines of all journal blocks. `block` is the number of the block's first line.
SELECT file_path, resource_key, line_no, file_lines.line, file_lines.line[1] AS op, s, p, o, g,
       max(line_no) FILTER (starts_with(file_lines.line, 'H ')) OVER (PARTITION BY file_path ORDER BY line_no) AS block
FROM journal_files
JOIN file_lines ON text_id = md5(journal)
LEFT JOIN statements ON statements.line = if(file_lines.line[:2] IN ('A ', 'D '), file_lines.line[3:], NULL)
WHERE file_lines.line <> ''
QUALIFY block IS NOT NULL
