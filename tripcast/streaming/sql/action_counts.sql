SELECT coalesce(user_id, 'not provided') AS user_id, column_name, value, count(*) AS n,
  max(event_time) AS last_event_time
FROM $feed_values GROUP BY 1, 2, 3
