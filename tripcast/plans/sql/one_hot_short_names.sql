WITH owners AS (
  SELECT * FROM $category_vocabulary JOIN (SELECT DISTINCT column_name, column_no FROM $user_categories)
    USING (column_name)
  QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY column_no DESC, first_seen DESC) = 1
)
SELECT split, id, short_name AS flag FROM $user_categories JOIN owners USING (column_name, value)
