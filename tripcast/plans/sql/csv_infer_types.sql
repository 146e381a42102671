WITH cells AS (
  SELECT file_name, unnest(f) AS field,
    unnest(['id', 'date_account_created', 'timestamp_first_active', 'date_first_booking', 'gender', 'age',
            'signup_method', 'signup_flow', 'language', 'affiliate_channel', 'affiliate_provider',
            'first_affiliate_tracked', 'signup_app', 'first_device_type', 'first_browser',
            'country_destination']) AS column_name
  FROM $user_fields WHERE status IN ('ok', 'bad_number')
), counts AS (
  SELECT file_name, column_name, count(*) AS n, count(*) - count(field) AS n_missing,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) AS n_integer,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}\.[0-9]+')) AS n_decimal
  FROM cells GROUP BY ALL
)
SELECT file_name, column_name,
  CASE WHEN n > n_missing + n_integer + n_decimal THEN 'string' WHEN n = n_integer THEN 'bigint' ELSE 'double' END
    AS inferred_type,
  n_missing, n_integer, n_decimal, n - n_missing - n_integer - n_decimal AS n_text
FROM counts
