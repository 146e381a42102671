SELECT spoken AS language, count(*) AS n_users, count(c.country_destination) AS n_travellers,
  count(*) FILTER (destination_language = spoken) / nullif(n_travellers, 0) AS same_language_share,
  avg(if(isnan(distance_km), NULL, distance_km)) AS mean_distance_km,
  avg(if(isnan(language_levenshtein_distance), NULL, language_levenshtein_distance)) AS mean_language_distance
FROM (SELECT coalesce(language, 'not provided') AS spoken, country_destination FROM train_users)
LEFT JOIN countries AS c USING (country_destination)
GROUP BY spoken
