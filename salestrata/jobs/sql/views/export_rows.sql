SELECT export_date, file_name, is_header,
  [
    nullif(if(field LIKE '"%', replace(regexp_extract(field, '"((?:[^"]|"")*)', 1), '""', '"'), field), '')
    FOR field IN regexp_extract_all(',' || bare_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
  ] AS fields,
  [
    CASE WHEN regexp_full_match(field, '\d\d/\d\d/\d{4}') AND field NOT LIKE '%0000'
         THEN try_strptime(field, '%d/%m/%Y')::DATE END
    FOR field IN fields
  ] AS dates
FROM (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY export_date, file_name) AS is_header,
    if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS bare_text
  FROM export_lines
  WHERE file_name LIKE '%.csv' AND replace(line_text, ' ', '') <> ''
)
