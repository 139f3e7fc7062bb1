-- The numbered lines of every payload, cached snapshot and journal. `text_id` is the MD5 of the whole text.
SELECT md5(content) AS text_id,
       generate_subscripts(string_split(content, chr(10)), 1)::BIGINT AS line_no,
       regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line
FROM (
    SELECT payload AS content FROM change_records UNION SELECT payload FROM cache_records
    UNION SELECT nquads FROM cache_files UNION SELECT journal FROM journal_files
)
