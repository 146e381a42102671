SELECT *, sum(n_users) OVER (PARTITION BY split ORDER BY month = 'unknown', month)::BIGINT AS running_users
FROM (
  SELECT split, coalesce(strftime(coalesce(created, active), '%Y-%m'), 'unknown') AS month, count(*) AS n_users,
    count(date_first_booking) AS n_booked, count(*) FILTER (id IN (SELECT user_id FROM sessions)) AS n_active
  FROM $parsed_users GROUP BY 1, 2
)
