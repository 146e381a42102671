-- Every user row with its three dates parsed strictly; null where that fails.
SELECT *,
  CASE WHEN regexp_full_match(date_account_created, '\d{4}-\d{1,2}-\d{1,2}') AND date_account_created >= '0001'
    THEN try_strptime(date_account_created, '%Y-%m-%d') END AS created,
  CASE WHEN regexp_full_match(date_first_booking, '\d{4}-\d{1,2}-\d{1,2}') AND date_first_booking >= '0001'
    THEN try_strptime(date_first_booking, '%Y-%m-%d') END AS booked,
  CASE WHEN regexp_full_match(timestamp_first_active::VARCHAR, '\d{14}')
    THEN try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S') END AS active
FROM $stacked_users
