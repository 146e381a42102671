SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY secs DESC) AS place
FROM (
  SELECT user_id AS id, device_type, coalesce(sum(secs_elapsed) FILTER (NOT isnan(secs_elapsed)), 0) AS secs
  FROM sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL
)
