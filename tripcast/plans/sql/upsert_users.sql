SELECT *, 'kept' AS origin, NULL::BIGINT AS update_id FROM train_users WHERE id NOT IN (SELECT id FROM user_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), CASE WHEN id IN (SELECT id FROM train_users) THEN 'updated' ELSE 'inserted' END AS origin
FROM $latest_updates
