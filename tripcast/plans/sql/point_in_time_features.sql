WITH versions AS (
  SELECT DISTINCT update_id, id, updated_at FROM user_updates
), known AS (
  SELECT update_id, action, action_type, action_detail, device_type, secs_elapsed
  FROM versions JOIN sessions ON user_id = id
  UNION ALL
  SELECT update_id, action, action_type, action_detail, device_type, secs_elapsed
  FROM versions JOIN (SELECT DISTINCT * FROM session_feed) ON user_id = id AND received_at <= updated_at
), counts AS (
  SELECT update_id, column_name, coalesce(value, 'not provided') AS value, count(*)::DOUBLE AS amount
  FROM known UNPIVOT INCLUDE NULLS (value FOR column_name IN (action, action_type, action_detail))
  GROUP BY ALL
), totals AS (
  SELECT update_id, device_type, coalesce(sum(secs_elapsed) FILTER (NOT isnan(secs_elapsed)), 0) AS secs
  FROM known WHERE device_type IS NOT NULL GROUP BY ALL
), amounts AS (
  SELECT * FROM counts
  UNION ALL
  SELECT update_id, ['primary_device', 'secondary_device'][place], device_type, secs
  FROM (SELECT *, dense_rank() OVER (PARTITION BY update_id ORDER BY secs DESC) AS place FROM totals)
  WHERE place <= 2
)
SELECT update_id, id, updated_at, coalesce(column_name, 'none') AS column_name, coalesce(value, '') AS value,
  coalesce(amount, 0) AS amount
FROM versions LEFT JOIN amounts USING (update_id)
