-- The Mann-Whitney statistic from mid-ranks.
WITH ranked AS (
  SELECT country, country = country_destination AS is_member,
    rank() OVER (PARTITION BY country ORDER BY probability)
      + (count(*) OVER (PARTITION BY country, probability) - 1) / 2 AS mid_rank
  FROM $segment_probabilities WHERE split = 'train'
)
SELECT country, count(*) FILTER (is_member) AS n_positive, count(*) FILTER (NOT is_member) AS n_negative,
  (sum(mid_rank) FILTER (is_member) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY country
