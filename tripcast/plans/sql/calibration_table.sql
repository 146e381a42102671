SELECT country, least(10 * above // below, 9)::INT AS bin, count(*) AS n_users, avg(probability) AS mean_probability,
  avg((country = country_destination)::INT) AS observed_rate
FROM $segment_probabilities WHERE split = 'train' GROUP BY ALL
