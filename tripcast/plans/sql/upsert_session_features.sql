WITH combined AS (
  SELECT * FROM sessions UNION ALL BY NAME SELECT DISTINCT * FROM session_feed
)
SELECT * FROM (WITH sessions AS (SELECT * FROM combined) SELECT * FROM $session_features)
