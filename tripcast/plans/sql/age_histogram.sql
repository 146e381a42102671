SELECT split,
  CASE WHEN age IS NULL OR isnan(age) THEN 'missing' WHEN age <= 15 THEN 'too_low' WHEN age >= 90 THEN 'too_high'
    ELSE age_bucket END AS band,
  count(*) AS n_users, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
  count(date_first_booking) AS n_booked
FROM $aged_users GROUP BY split, band
