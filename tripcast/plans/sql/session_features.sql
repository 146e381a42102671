SELECT id, feature, amount AS value FROM $named_activity
