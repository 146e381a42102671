SELECT split, id, age,
  (isodow(date_account_created) - 1)::INT AS day_account_created,
  month(date_account_created)::INT AS month_account_created,
  quarter(date_account_created)::INT AS quarter_account_created,
  year(date_account_created)::INT AS year_account_created,
  hour(timestamp_first_active)::INT AS hour_first_active,
  (isodow(timestamp_first_active) - 1)::INT AS day_first_active,
  month(timestamp_first_active)::INT AS month_first_active,
  quarter(timestamp_first_active)::INT AS quarter_first_active,
  year(timestamp_first_active)::INT AS year_first_active,
  floor((epoch(date_account_created) - epoch(timestamp_first_active)) / 86400)::INT AS created_less_active,
  flags, country_destination
FROM $clean_users
JOIN (SELECT split, id, string_agg(feature, ' ' ORDER BY feature) AS flags FROM $user_flags GROUP BY ALL)
  USING (split, id)
