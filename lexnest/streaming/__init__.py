"""Structured Streaming jobs that keep counts, the case export and the search index current."""
