"""Structured Streaming jobs that incrementally update the activity log, features and rankings."""
