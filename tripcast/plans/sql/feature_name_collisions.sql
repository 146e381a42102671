WITH pairs AS (
  SELECT column_name, value, 'flag' AS kind,
    column_name[:5] || '_' || translate(lower(value), ' /()-', '__')[:10] AS name, count(*) AS n_rows
  FROM $user_categories WHERE value IS NOT NULL GROUP BY column_name, value
  UNION ALL
  SELECT column_name, value, 'count', column_name || '_' || translate(lower(value), ' /()-', '__'), count(*)
  FROM $log_values GROUP BY column_name, value
)
SELECT column_name, value, kind, name, count(*) OVER (PARTITION BY kind, name)::INT AS n_sharing, n_rows
FROM pairs QUALIFY n_sharing > 1
