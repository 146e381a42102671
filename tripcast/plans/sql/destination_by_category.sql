SELECT *, n_users / sum(n_users) OVER (PARTITION BY column_name, value) AS share,
  share / (sum(n_users) OVER (PARTITION BY country_destination) / sum(n_users) OVER ()) AS lift
FROM (
  SELECT column_name, coalesce(raw, 'not provided') AS value, country_destination, count(*) AS n_users
  FROM $user_categories WHERE split = 'train' GROUP BY 1, 2, 3
)
