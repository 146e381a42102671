WITH popularity AS (
  SELECT country_destination, row_number() OVER (ORDER BY n_users DESC, country_destination DESC) AS popular
  FROM $class_codes
), ranks AS (
  SELECT rank, popular, unnest([1, 2, 3, 4, 5]) AS k
  FROM $segment_probabilities JOIN popularity USING (country_destination) WHERE country = country_destination
)
SELECT k, avg((rank <= k)::INT) AS hit_rate, avg((rank <= k)::INT / log2(rank + 1)) AS ndcg,
  avg((popular <= k)::INT) AS popular_hit_rate, avg((popular <= k)::INT / log2(popular + 1)) AS popular_ndcg
FROM ranks GROUP BY k
