"""Structured Streaming jobs that read landing directories and checkpoint to the store."""
