WITH described AS (
  SELECT feature, count(*) FILTER (split = 'train') AS n_nonzero, (SELECT count(*) FROM train_users) AS n_users,
    count(DISTINCT value) FILTER (split = 'train') AS n_values,
    list((id, value) ORDER BY id) FILTER (split = 'train') AS cells
  FROM $feature_table GROUP BY feature
), judged AS (
  SELECT *, min(feature) OVER (PARTITION BY cells) AS earliest,
    CASE
      WHEN n_nonzero = 0 OR n_nonzero = n_users AND n_values = 1 THEN 'constant'
      WHEN earliest < feature THEN 'duplicate'
      WHEN 100 * n_nonzero < n_users THEN 'rare'
      ELSE 'kept'
    END AS verdict
  FROM described
)
SELECT feature, n_nonzero, verdict, if(verdict = 'duplicate', earliest, NULL) AS same_as,
  if(verdict = 'kept', row_number() OVER (PARTITION BY verdict ORDER BY feature) - 1, NULL)::INTEGER AS position
FROM judged
