WITH csv_lines AS (SELECT *, 'id,' AS header FROM user_csv_lines)
SELECT *,
  CASE WHEN NOT well_quoted THEN 'bad_quotes'
    WHEN len(f) > 16 THEN 'too_many_fields'
    WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,18}') OR NOT regexp_full_match(f[8], '-?[0-9]{1,18}')
      OR NOT regexp_full_match(f[6], '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'bad_number'
    ELSE 'ok' END AS status
FROM $csv_fields
