SELECT country_destination, count(id) AS n_users, count(id) / (SELECT count(*) FROM train_users) AS share,
  rank() OVER (ORDER BY count(id) DESC)::INT AS rank, count(countries.country_destination) > 0 AS in_lookup,
  distance_km, destination_language
FROM train_users FULL JOIN countries USING (country_destination)
GROUP BY country_destination, distance_km, destination_language
