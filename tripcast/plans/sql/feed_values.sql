SELECT user_id, event_time, received_at, unnest(['action', 'action_type', 'action_detail']) AS column_name,
  coalesce(unnest([action, action_type, action_detail]), 'not provided') AS value
FROM (SELECT DISTINCT * FROM session_feed)
