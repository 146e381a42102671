SELECT date_trunc('hour', event_time) AS hour_start, coalesce(device_type, 'not provided') AS device_type,
  count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(*) - count(user_id) AS n_anonymous,
  coalesce(sum(if(isnan(secs_elapsed), NULL, secs_elapsed)), 0) AS total_secs
FROM (SELECT DISTINCT * FROM session_feed) GROUP BY 1, 2
