-- One row per user and category. `raw` is the value as it is, `value` has the affiliate gap filled.
SELECT *, CASE WHEN column_name = 'first_affiliate_tracked' THEN coalesce(raw, '-1') ELSE raw END AS value
FROM (
  SELECT split, id, country_destination, unnest(range(10)) AS column_no,
    unnest(['gender', 'signup_method', 'signup_flow', 'language', 'affiliate_channel', 'affiliate_provider',
            'first_affiliate_tracked', 'signup_app', 'first_device_type', 'first_browser']) AS column_name,
    unnest([gender, signup_method, signup_flow::VARCHAR, language, affiliate_channel, affiliate_provider,
            first_affiliate_tracked, signup_app, first_device_type, first_browser]) AS raw
  FROM $stacked_users
)
