-- The fields of every non-empty line after a file's first, unquoted, with empty ones as null.
SELECT file_name,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM import_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND line_text <> ''
