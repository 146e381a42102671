SELECT *, count(*) OVER (PARTITION BY role) AS role_rows,
  count(*) FILTER (has_activity) OVER (PARTITION BY role) AS role_active_rows
FROM (
  SELECT split, id, CASE WHEN id IN (SELECT id FROM train_users) THEN 'train' ELSE 'score' END AS role,
    EXISTS (SELECT 1 FROM sessions WHERE user_id = id) AS has_activity
  FROM $stacked_users
)
