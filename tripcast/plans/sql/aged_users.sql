SELECT *, CASE WHEN age > 15 AND age < 90 THEN floor(age / 5)::INT * 5 END AS low, low || '-' || (low + 4) AS age_bucket
FROM $stacked_users
