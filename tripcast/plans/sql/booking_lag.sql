SELECT country_destination, count(*) AS n_users, count(date_first_booking) AS n_with_date, count(lag) AS n_lags,
  count(*) FILTER (lag < 0) AS n_negative, avg(lag) AS mean_days,
  list(lag ORDER BY lag NULLS LAST)[(n_lags + 1) // 2] AS median_days,
  list(lag ORDER BY lag NULLS LAST)[(9 * n_lags + 9) // 10] AS p90_days
FROM (SELECT *, date_diff('day', created, booked)::INT AS lag FROM $parsed_users WHERE split = 'train')
GROUP BY country_destination
