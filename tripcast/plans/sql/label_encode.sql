SELECT id, code, country_destination AS decoded, n_classes
FROM train_users JOIN $class_codes USING (country_destination)
