SELECT line_id, status, f[1] AS id, f[2] AS date_account_created, f[3]::BIGINT AS timestamp_first_active,
  f[4] AS date_first_booking, f[5] AS gender, f[6]::DOUBLE AS age, f[7] AS signup_method,
  f[8]::BIGINT AS signup_flow, f[9] AS language, f[10] AS affiliate_channel, f[11] AS affiliate_provider,
  f[12] AS first_affiliate_tracked, f[13] AS signup_app, f[14] AS first_device_type, f[15] AS first_browser,
  f[16] AS country_destination
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN f END AS f FROM $user_fields)
