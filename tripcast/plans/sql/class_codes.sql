SELECT country_destination, count(*) AS n_users, (row_number() OVER (ORDER BY country_destination) - 1)::INT AS code,
  count(*) OVER ()::INT AS n_classes
FROM train_users GROUP BY country_destination
