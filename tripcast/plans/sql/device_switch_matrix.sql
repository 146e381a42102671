WITH taken AS (
  SELECT coalesce(first_device_type, 'not provided') AS came_with, device_type,
    count(DISTINCT (split, id)) OVER (PARTITION BY came_with) AS n_taken
  FROM $stacked_users JOIN $ranked_devices USING (id) WHERE place = 1
)
SELECT came_with AS first_device_type, device_type AS primary_device, count(*) AS n_users, count(*) / n_taken AS share
FROM taken GROUP BY came_with, device_type, n_taken
