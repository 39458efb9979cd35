"""Structured Streaming jobs that keep the clean tables and the main results
current as new tracker exports land in a folder."""
