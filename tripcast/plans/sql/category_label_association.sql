WITH cells AS (
  SELECT column_name, [raw] AS value, country_destination, count(*) AS observed
  FROM $user_categories WHERE split = 'train' GROUP BY ALL
), grid AS (
  SELECT *, (SELECT count(*) FROM train_users) AS n,
    unnest((SELECT list(country_destination) FROM $class_codes)) AS country_destination
  FROM (SELECT column_name, value, sum(observed) AS of_value FROM cells GROUP BY ALL)
), terms AS (
  SELECT *, of_value * n_users / n AS expected
  FROM grid JOIN $class_codes USING (country_destination)
  LEFT JOIN cells USING (column_name, value, country_destination)
)
SELECT column_name, count(DISTINCT value) AS n_values, (n_values - 1) * (n_classes - 1) AS dof,
  sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi_square,
  sqrt(chi_square / nullif(n * (least(n_values, n_classes) - 1), 0)) AS cramers_v
FROM terms GROUP BY column_name, n_classes, n
