WITH csv_lines AS (SELECT *, 'user_id,' AS header FROM session_csv_lines),
judged AS (
  SELECT *,
    CASE WHEN NOT well_quoted THEN 'bad_quotes'
      WHEN len(f) > 6 THEN 'too_many_fields'
      WHEN NOT regexp_full_match(f[6], '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'bad_number'
      ELSE 'ok' END AS status
  FROM $csv_fields
)
SELECT line_id, status, f[1] AS user_id, f[2] AS action, f[3] AS action_type, f[4] AS action_detail,
  f[5] AS device_type, f[6]::DOUBLE AS secs_elapsed
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN f END AS f FROM judged)
