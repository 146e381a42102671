-- Each id's activity features with the column and value that they stand for.
WITH amounts AS (
  SELECT coalesce(user_id, 'not provided') AS id, column_name, value, count(*)::DOUBLE AS amount
  FROM $log_values GROUP BY ALL
  UNION ALL
  SELECT id, ['primary_device', 'secondary_device'][place], device_type, 1 FROM $ranked_devices WHERE place <= 2
), named AS (
  SELECT *, column_name || '_' || translate(lower(value), ' /()-', '__') AS name FROM amounts
)
SELECT id, column_name, value, amount,
  concat_ws('-', name, nullif(dense_rank() OVER (PARTITION BY name ORDER BY column_name, value), 1)) AS feature
FROM named
UNION ALL
SELECT DISTINCT id, 'secs', NULL, secs, ['primary_secs', 'secondary_secs'][place]
FROM $ranked_devices WHERE place <= 2 AND secs <> 0
