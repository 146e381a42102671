WITH placed AS (
  SELECT *, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS place, count(DISTINCT feature) OVER ()::INT AS n_features
  FROM $feature_table
)
SELECT split, id, code AS label_code, n_features, list(place ORDER BY place) AS positions,
  list(value ORDER BY place) AS amounts
FROM placed JOIN $stacked_users USING (split, id) LEFT JOIN $class_codes USING (country_destination)
GROUP BY ALL
