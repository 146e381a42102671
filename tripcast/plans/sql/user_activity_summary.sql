SELECT user_id, count(*) AS n_rows, count(DISTINCT action) AS n_actions, count(DISTINCT device_type) AS n_devices,
  count(secs) AS n_timed, coalesce(sum(secs), 0) AS total_secs, median(secs) AS median_secs, max(secs) AS max_secs
FROM (SELECT *, if(isnan(secs_elapsed), NULL, secs_elapsed) AS secs FROM sessions WHERE user_id IS NOT NULL)
GROUP BY user_id
