WITH per_user AS (
  SELECT split, count(DISTINCT primary_device)::INT AS n_primary, count(DISTINCT secondary_device)::INT AS n_secondary,
    max(primary_secs) AS primary_secs, count(*) AS n_rows
  FROM $user_devices GROUP BY split, id
)
SELECT split, n_primary, n_secondary, count(*) AS n_users,
  count(*) FILTER (n_primary > 0 AND primary_secs = 0) AS n_untimed, sum(n_rows - 1)::BIGINT AS extra_rows
FROM per_user GROUP BY split, n_primary, n_secondary
