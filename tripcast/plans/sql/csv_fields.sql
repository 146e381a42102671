-- The data lines of `csv_lines`, split into fields with missing values as null.
SELECT line_id, file_name,
  regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
  [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN field END
   FOR field IN [CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
                 FOR part IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS f
FROM csv_lines
WHERE raw_line <> '' AND NOT starts_with(raw_line, header)
