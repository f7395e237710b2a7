SELECT file_name, line_no, line_text, is_header,
  [
    CASE WHEN field LIKE '"%"' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
         ELSE field END
    FOR field IN regexp_extract_all(bare_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS fields
FROM (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS bare_text
  FROM landing_lines
  WHERE file_name LIKE '%.csv' AND replace(line_text, ' ', '') <> ''
)
