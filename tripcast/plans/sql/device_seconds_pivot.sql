WITH totals AS $ranked_devices,
grid AS (
  SELECT *, unnest((SELECT list(DISTINCT device_type) FROM totals)) AS device_type
  FROM (SELECT id, max(secs) AS max_secs FROM totals GROUP BY id)
)
SELECT id AS user_id, device_type, totals.secs IS NOT NULL AS used, coalesce(totals.secs, 0) AS secs, max_secs
FROM grid LEFT JOIN totals USING (id, device_type)
