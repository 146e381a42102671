WITH amounts AS (
  SELECT user_id, column_name || '=' || value AS feature, ln(1 + count(*)) AS x
  FROM $log_values WHERE user_id IS NOT NULL GROUP BY user_id, feature
), moments AS (
  SELECT feature, (SELECT count(DISTINCT user_id) FROM amounts) AS n, sum(x) AS s, sum(x * x) AS ss
  FROM amounts GROUP BY feature HAVING count(*) < (SELECT count(DISTINCT user_id) FROM amounts) OR min(x) < max(x)
), products AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_both, sum(a.x * b.x) AS product
  FROM amounts AS a JOIN amounts AS b ON a.user_id = b.user_id AND a.feature < b.feature GROUP BY ALL
)
SELECT feature_a, feature_b, n_both,
  (a.n * product - a.s * b.s) / sqrt((a.n * a.ss - a.s * a.s) * (a.n * b.ss - b.s * b.s)) AS correlation
FROM products JOIN moments AS a ON a.feature = feature_a JOIN moments AS b ON b.feature = feature_b
WHERE correlation >= 0.8
