WITH spellings AS (
  SELECT column_name, cell AS spelling, count(*) AS line_count
  FROM text_cells
  WHERE column_name IN ('ship_mode', 'segment', 'country', 'city', 'category')
  GROUP BY ALL
)
SELECT *, first_value(spelling) OVER label AS usual_spelling,
  first_value(line_count) OVER label AS usual_line_count
FROM spellings
WINDOW label AS (
  PARTITION BY column_name, lower(trim(spelling, ' '))
  ORDER BY line_count DESC, length(spelling) - length(trim(spelling, ' ')), spelling DESC
)
QUALIFY spelling <> usual_spelling
