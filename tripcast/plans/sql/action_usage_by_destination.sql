WITH used AS (
  SELECT id, coalesce(action, 'not provided') AS action, country_destination
  FROM sessions JOIN train_users ON user_id = id
), counted AS (
  SELECT *, count(DISTINCT id) OVER (PARTITION BY country_destination) AS of_label,
    count(DISTINCT id) OVER (PARTITION BY action) / count(DISTINCT id) OVER () AS overall
  FROM used
)
SELECT action, country_destination, count(*) AS n_rows, count(DISTINCT id) AS n_users, n_users / of_label AS reach,
  reach / overall AS lift
FROM counted GROUP BY action, country_destination, of_label, overall
