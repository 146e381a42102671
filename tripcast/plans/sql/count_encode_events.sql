WITH counts AS (
  SELECT user_id, event_type, count(*) AS n FROM events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT user_id, unnest((SELECT list(DISTINCT event_type) FROM counts)) AS event_type
  FROM (SELECT DISTINCT user_id FROM counts)
), named AS (
  SELECT *, 'event_type_' || translate(lower(event_type), ' /()-', '__') AS name FROM grid
)
SELECT user_id,
  concat_ws('-', name, nullif(dense_rank() OVER (PARTITION BY name ORDER BY event_type), 1)) AS feature,
  coalesce(n, 0) AS n
FROM named LEFT JOIN counts USING (user_id, event_type)
