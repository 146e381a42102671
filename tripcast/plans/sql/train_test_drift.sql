SELECT column_name, count(*) FILTER (in_train = 0) AS n_new, count(*) FILTER (in_test = 0) AS n_gone,
  coalesce(sum(in_test) FILTER (in_train = 0), 0) AS new_share, sum(abs(in_train - in_test)) / 2 AS distance
FROM (
  SELECT column_name, count(*) FILTER (split = 'train') / (SELECT count(*) FROM train_users) AS in_train,
    count(*) FILTER (split = 'test') / (SELECT count(*) FROM test_users) AS in_test
  FROM $user_categories GROUP BY column_name, raw
)
GROUP BY column_name
