SELECT split, id, feature_name AS feature FROM $user_categories JOIN $category_vocabulary USING (column_name, value)
