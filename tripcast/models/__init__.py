"""Destination models, hyperparameter tuning and evaluation metrics."""
