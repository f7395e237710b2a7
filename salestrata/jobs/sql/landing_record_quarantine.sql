SELECT r.file_name, r.line_no,
  CASE
    WHEN NOT regexp_full_match(r.line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'broken_quoting'
    WHEN len(r.fields) < len(h.fields) THEN 'too_few_fields'
    WHEN len(r.fields) > len(h.fields) THEN 'too_many_fields'
    WHEN NOT regexp_full_match(r.fields[1], '-?\d{1,18}') THEN 'bad_row_id'
    WHEN NOT regexp_full_match(r.fields[15], '-?\d+(\.\d+)?') THEN 'bad_amount'
  END AS reason,
  r.line_text
FROM csv_records r JOIN csv_rows h ON r.file_name = h.file_name AND h.is_header
WHERE reason IS NOT NULL
