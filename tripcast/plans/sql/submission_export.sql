SELECT id, rank, country, probability FROM $segment_probabilities
WHERE rank <= 5 AND id NOT IN (SELECT id FROM train_users)
