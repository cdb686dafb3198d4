"""Structured Streaming jobs that incrementally update tables from a live feed of fixes."""
