-- Every user's smoothed probability of every class, with its rank.
WITH users AS (
  SELECT split, id, country_destination, [gender, language, signup_app] AS segment FROM $stacked_users
), pairs AS (
  SELECT *, unnest((SELECT list(DISTINCT country_destination) FROM train_users)) AS country FROM users
), fractions AS (
  SELECT *, count(*) FILTER (country = country_destination) OVER (PARTITION BY segment, country) + 1 AS above,
    count(country_destination) OVER (PARTITION BY segment, country) + count(*) OVER (PARTITION BY split, id) AS below
  FROM pairs
)
SELECT *, above / below AS probability,
  row_number() OVER (PARTITION BY split, id ORDER BY above DESC, country DESC)::INT AS rank
FROM fractions
