WITH live AS (
  SELECT column_name, value, event_time FROM $feed_values
  UNION ALL
  SELECT 'device_type', device_type, event_time FROM (SELECT DISTINCT * FROM session_feed) WHERE device_type IS NOT NULL
), known AS (
  SELECT column_name, value FROM $log_values UNION SELECT 'device_type', device_type FROM sessions
)
SELECT column_name, value, count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM live ANTI JOIN known USING (column_name, value) GROUP BY ALL
