WITH cells AS (
  SELECT 'train_users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM train_users)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'test_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_users)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'sessions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sessions)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT table_name, column_name, is_number, count(*) AS n,
    CASE WHEN NOT is_number THEN raw WHEN raw = '-0.0' THEN '0.0' WHEN raw NOT LIKE '%nan' THEN raw END AS value
  FROM (
    SELECT *, column_name IN ('timestamp_first_active', 'age', 'signup_flow', 'secs_elapsed') AS is_number FROM cells
  )
  GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
  coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing, count(value) AS n_distinct,
  coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
  min(try_cast(value AS DOUBLE)) FILTER (is_number) AS min_value,
  max(try_cast(value AS DOUBLE)) FILTER (is_number) AS max_value,
  max(length(value)::INT) FILTER (NOT is_number) AS max_length
FROM counted GROUP BY table_name, column_name
