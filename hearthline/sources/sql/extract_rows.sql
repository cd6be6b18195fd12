-- The non-empty lines of the selected files, split into unquoted fields.
SELECT dataset, file_name, line_no,
    [if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM extract_lines
JOIN extract_files USING (file_name)
WHERE status = 'selected' AND line_text <> ''
