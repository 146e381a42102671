SELECT 'train' AS split, * FROM train_users
UNION ALL BY NAME
SELECT 'test' AS split, * FROM test_users
