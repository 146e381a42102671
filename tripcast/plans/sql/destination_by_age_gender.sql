WITH matched AS (
  SELECT b.country_destination, b.age_bucket, b.gender,
    if(isnan(population_in_thousands), NULL, population_in_thousands) AS population,
    count(id) AS n_users
  FROM age_gender_buckets AS b
  LEFT JOIN $aged_users AS u
    ON u.country_destination = b.country_destination AND u.age_bucket = b.age_bucket AND lower(u.gender) = b.gender
  GROUP BY ALL
)
SELECT * EXCLUDE (population), n_users / nullif(sum(n_users) OVER country, 0) AS user_share,
  population / nullif(sum(population) OVER country, 0) AS population_share
FROM matched WINDOW country AS (PARTITION BY country_destination)
