WITH choices AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY above DESC, country) = 1 AS chosen
  FROM $segment_probabilities WHERE split = 'train'
), cells AS (
  SELECT country_destination AS actual, country AS predicted, count(*) FILTER (chosen) AS n_users
  FROM choices GROUP BY ALL
)
SELECT *, n_users / sum(n_users) OVER (PARTITION BY actual) AS share_of_actual,
  n_users / nullif(sum(n_users) OVER (PARTITION BY predicted), 0) AS share_of_predicted,
  sum(n_users) FILTER (actual = predicted) OVER () / sum(n_users) OVER () AS accuracy
FROM cells
