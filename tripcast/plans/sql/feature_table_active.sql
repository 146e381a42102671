WITH activity AS $named_activity,
copies AS (
  SELECT *, row_number() OVER (PARTITION BY split, id ORDER BY primary_device, secondary_device)::INT AS copy_no
  FROM $user_devices WHERE id IN (SELECT id FROM activity)
), features AS (
  SELECT * FROM $feature_table WHERE feature NOT IN ('day_first_active', 'created_less_active')
  UNION ALL
  SELECT split, id, unnest(['day_first_active', 'days_first_activity_after_creation']),
    unnest([day(timestamp_first_active), floor((epoch(timestamp_first_active) - epoch(date_account_created)) / 86400)])
  FROM $clean_users
)
SELECT split, id, copy_no, feature, features.value
FROM copies JOIN features USING (split, id) LEFT JOIN activity USING (id, feature)
WHERE features.value <> 0
  AND CASE column_name
    WHEN 'primary_device' THEN activity.value = primary_device
    WHEN 'secondary_device' THEN activity.value = secondary_device
    ELSE true END
