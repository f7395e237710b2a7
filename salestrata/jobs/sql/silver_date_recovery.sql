WITH texts AS (
  SELECT DISTINCT unnest([order_text, ship_text]) AS raw FROM typed_lines
), readings AS (
  SELECT raw, trim(raw, ' ') AS bare,
    CASE
      WHEN bare LIKE '%0000%' THEN NULL
      WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%d/%m/%Y')
      WHEN regexp_full_match(bare, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(bare, '%d.%m.%Y')
      WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
    END::DATE AS reading
  FROM texts
)
SELECT row_id, order_id, o.reading AS order_date, s.reading AS ship_date,
  CASE WHEN order_text IS NULL THEN 'missing' WHEN l.order_date IS NOT NULL THEN 'strict'
       WHEN o.reading IS NOT NULL THEN 'recovered' ELSE 'unreadable' END AS order_date_status,
  CASE WHEN ship_text IS NULL THEN 'missing' WHEN l.ship_date IS NOT NULL THEN 'strict'
       WHEN s.reading IS NOT NULL THEN 'recovered' ELSE 'unreadable' END AS ship_date_status
FROM typed_lines l
  LEFT JOIN readings o ON o.raw = order_text
  LEFT JOIN readings s ON s.raw = ship_text
