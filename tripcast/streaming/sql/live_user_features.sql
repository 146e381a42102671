WITH train_users AS $latest_updates, test_users AS (SELECT * FROM train_users WHERE false)
SELECT id, update_id,
  cleaned.* EXCLUDE (split, id, date_account_created, timestamp_first_active, country_destination, malformed),
  calendar.* EXCLUDE (split, id, age, flags)
FROM train_users JOIN $clean_users AS cleaned USING (id) JOIN $user_features AS calendar USING (id)
