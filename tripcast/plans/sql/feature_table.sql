SELECT split, id, feature, value
FROM (
  UNPIVOT (SELECT split, id, COLUMNS(* EXCLUDE (split, id, flags, country_destination))::DOUBLE FROM $user_features)
  ON COLUMNS(* EXCLUDE (split, id)) INTO NAME feature VALUE value
)
WHERE value <> 0
UNION ALL
SELECT split, id, feature, 1 FROM $user_flags
UNION ALL
SELECT split, id, feature, value FROM $stacked_users JOIN $session_features USING (id)
