WITH marked AS (
  SELECT *, user_id NOT IN (SELECT id FROM $stacked_users) AND user_id IS NOT NULL AS is_unknown,
    row_number() OVER (PARTITION BY user_id, action, action_type, action_detail, device_type, secs_elapsed) AS copy_no
  FROM sessions
), checks AS (
  SELECT user_id,
    unnest(['all', 'null_user', 'unknown_user', 'null_device', 'null_action', 'missing_secs', 'negative_secs',
            'repeated']) AS check_name,
    unnest([true, user_id IS NULL, is_unknown, device_type IS NULL, action || action_type || action_detail IS NULL,
            secs_elapsed IS NULL OR isnan(secs_elapsed), secs_elapsed < 0, copy_no > 1]) AS hit
  FROM marked
)
SELECT check_name, count(*) FILTER (hit) AS n_rows, count(DISTINCT user_id) FILTER (hit) AS n_users,
  n_rows / count(*) AS share
FROM checks GROUP BY check_name
