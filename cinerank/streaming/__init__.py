"""Structured Streaming jobs over rating-event files and the feedback log."""
