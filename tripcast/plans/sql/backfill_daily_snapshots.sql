WITH received AS (
  SELECT user_id, received_at::DATE AS day, device_type,
    coalesce(if(isnan(secs_elapsed), NULL, secs_elapsed), 0) AS secs
  FROM (SELECT DISTINCT * FROM session_feed)
), covered AS (
  SELECT user_id, snapshot_date, device_type, count(*) FILTER (day = snapshot_date) AS n_new, count(*) AS n,
    sum(secs) AS secs
  FROM (SELECT DISTINCT user_id, day AS snapshot_date FROM received) JOIN received USING (user_id)
  WHERE day <= snapshot_date GROUP BY user_id, snapshot_date, device_type
)
SELECT user_id, snapshot_date, sum(n_new)::BIGINT AS n_new, sum(n)::BIGINT AS n_events, sum(secs) AS total_secs,
  first(device_type ORDER BY secs DESC, device_type) FILTER (device_type IS NOT NULL) AS primary_device,
  coalesce(max(secs) FILTER (device_type IS NOT NULL), 0) AS primary_secs
FROM covered GROUP BY user_id, snapshot_date
