SELECT id, country_destination, (ntile(3) OVER (PARTITION BY country_destination ORDER BY id) - 1)::INT AS fold
FROM train_users
