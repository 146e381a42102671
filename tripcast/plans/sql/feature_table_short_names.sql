WITH claims AS (
  SELECT id, device_type, ['prima_', 'secon_'][place] || translate(lower(device_type), ' /()-', '__')[:10] AS flag
  FROM $ranked_devices WHERE place <= 2
), owners AS (
  SELECT flag, device_type FROM claims GROUP BY flag, device_type
  QUALIFY row_number() OVER (PARTITION BY flag ORDER BY min(id) DESC, device_type DESC) = 1
)
SELECT split, id, feature, value FROM $feature_table ANTI JOIN $user_flags USING (feature)
WHERE NOT regexp_matches(feature, '^(primary|secondary)_device_')
UNION ALL
SELECT split, id, flag, 1 FROM $one_hot_short_names
UNION ALL
SELECT split, id, flag, 1 FROM $stacked_users JOIN claims USING (id) JOIN owners USING (flag, device_type)
