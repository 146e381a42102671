WITH features AS $feature_table,
grid AS (
  SELECT split, id, unnest((SELECT list(DISTINCT feature) FROM features)) AS feature FROM $stacked_users
), dense AS (
  SELECT split, feature, coalesce(value, 0) AS value FROM grid LEFT JOIN features USING (split, id, feature)
)
SELECT split, feature, count(*) AS n_users, count(*) FILTER (value <> 0) AS n_nonzero, avg(value) AS mean_value,
  stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value,
  min_value = max_value AS is_constant
FROM dense GROUP BY split, feature
