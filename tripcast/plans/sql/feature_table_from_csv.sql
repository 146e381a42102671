-- Own features are built with the line number as id; activity is then matched by the real id.
WITH lines AS (SELECT * FROM $csv_scan_users WHERE status = 'ok'),
own AS (
  WITH train_users AS (SELECT * REPLACE (line_id::VARCHAR AS id) FROM lines),
  test_users AS (SELECT * FROM train_users WHERE false),
  sessions AS (SELECT * FROM $csv_scan_sessions WHERE false)
  SELECT id::BIGINT AS line_id, feature, value FROM $feature_table
), activity AS (
  WITH sessions AS (SELECT * FROM $csv_scan_sessions WHERE status = 'ok')
  SELECT * FROM $session_features
)
SELECT line_id, id, feature, value FROM lines JOIN own USING (line_id)
UNION ALL
SELECT line_id, id, feature, value FROM lines JOIN activity USING (id)
