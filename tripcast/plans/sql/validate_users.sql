SELECT * FROM (
  SELECT split, id, unnest([
    CASE WHEN date_account_created IS NULL THEN 'missing_created' WHEN created IS NULL THEN 'bad_created' END,
    CASE WHEN timestamp_first_active IS NULL THEN 'missing_first_active'
      WHEN active IS NULL THEN 'bad_first_active' END,
    CASE WHEN NOT isnan(age) AND (age <= 15 OR age >= 90) THEN 'age_outlier' END,
    CASE WHEN id IN (SELECT id FROM train_users INTERSECT SELECT id FROM test_users) THEN 'id_in_both' END
  ]) AS rule
  FROM $parsed_users
)
WHERE rule IS NOT NULL
