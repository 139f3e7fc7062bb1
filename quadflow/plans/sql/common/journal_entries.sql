-- The change lines of complete blocks.
SELECT file_path, line_no, resource_key, commit_ts, op, s, p, o, g
FROM journal_lines JOIN journal_blocks USING (file_path, block)
WHERE commit_ts IS NOT NULL AND g IS NOT NULL
