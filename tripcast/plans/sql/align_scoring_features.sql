WITH layout AS (
  SELECT column_name, value, row_number() OVER (ORDER BY column_name, value) AS place
  FROM $user_categories WHERE split = 'train' AND value IS NOT NULL GROUP BY column_name, value
), held AS (
  SELECT id, list(place) AS places, (count(value) - count(place))::INT AS n_dropped,
    (10 - count(value))::INT AS n_null, (SELECT count(*) FROM layout) AS size
  FROM $user_categories LEFT JOIN layout USING (column_name, value)
  WHERE id NOT IN (SELECT id FROM train_users) GROUP BY id
)
SELECT id, array_to_string([list_contains(places, p)::INT FOR p IN range(1, size + 1)], '') AS bits, n_dropped, n_null
FROM held
