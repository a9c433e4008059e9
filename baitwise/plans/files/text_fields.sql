-- The lines with content of the table lines, numbered by place and split into fields.
WITH content AS (
    SELECT file_id, line_no,
           regexp_replace(CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id)
                               THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
                          '\r$', '') AS body
    FROM lines
)
SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
       [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(body || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)] AS fields
FROM content
WHERE body <> ''
