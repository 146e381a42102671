SELECT split, id, coalesce(created, active) AS date_account_created, active AS timestamp_first_active, gender,
  CASE WHEN age > 15 AND age < 90 THEN age ELSE -1 END AS age,
  signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
  coalesce(first_affiliate_tracked, '-1') AS first_affiliate_tracked,
  signup_app, first_device_type, first_browser, country_destination,
  (u.date_account_created IS NOT NULL AND created IS NULL)
    OR (u.timestamp_first_active IS NOT NULL AND active IS NULL) AS malformed
FROM $parsed_users AS u
