WITH users AS (
  SELECT * FROM $user_categories JOIN $stratified_folds USING (id, country_destination)
), fitted AS (
  SELECT * REPLACE (unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold) FROM users
), rules AS (
  SELECT column_name, raw, fold, country_destination AS guess FROM fitted GROUP BY column_name, raw, fold, guess
  QUALIFY row_number() OVER (PARTITION BY column_name, raw, fold ORDER BY count(*) DESC, guess) = 1
), fallbacks AS (
  SELECT fold, country_destination AS fallback FROM fitted GROUP BY fold, fallback
  QUALIFY row_number() OVER (PARTITION BY fold ORDER BY count(*) DESC, fallback) = 1
), scores AS (
  SELECT column_no, u.column_name, u.fold,
    avg((country_destination IS NOT DISTINCT FROM coalesce(guess, fallback))::INT) AS accuracy
  FROM users AS u
  LEFT JOIN rules AS r ON r.column_name = u.column_name AND r.raw IS NOT DISTINCT FROM u.raw AND r.fold = u.fold
  LEFT JOIN fallbacks AS f ON f.fold = u.fold
  GROUP BY ALL
)
SELECT column_no::INT AS candidate, column_name, max(accuracy) FILTER (fold = 0) AS accuracy_0,
  max(accuracy) FILTER (fold = 1) AS accuracy_1, max(accuracy) FILTER (fold = 2) AS accuracy_2,
  avg(accuracy) AS mean_accuracy, row_number() OVER (ORDER BY round(avg(accuracy), 12) DESC, column_no) = 1 AS is_best
FROM scores GROUP BY column_no, column_name
