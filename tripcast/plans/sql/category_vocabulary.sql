WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY split DESC, id) AS row_no FROM $user_categories
), pairs AS (
  SELECT column_name, value, min(row_no) AS first_row,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
    coalesce(translate(lower(value), ' /()-', '__'), 'nan') AS slug
  FROM numbered GROUP BY column_name, value
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first_row)::INT AS first_seen,
  value, train_rows, test_rows,
  concat_ws('-', column_name || '_' || slug,
    nullif(row_number() OVER (PARTITION BY column_name, slug ORDER BY value NULLS LAST), 1)) AS feature_name,
  column_name[:5] || '_' || slug[:10] AS short_name
FROM pairs
