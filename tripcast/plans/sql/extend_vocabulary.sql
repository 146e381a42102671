WITH logged AS (SELECT DISTINCT column_name, value FROM $log_values),
entries AS (
  SELECT *, NULL::DATE AS added_on FROM logged
  UNION ALL
  SELECT column_name, value, min(received_at)::DATE
  FROM $feed_values ANTI JOIN logged USING (column_name, value) GROUP BY column_name, value
)
SELECT column_name, value, (row_number() OVER (ORDER BY added_on NULLS FIRST, column_name, value) - 1)::INT AS position,
  added_on
FROM entries
