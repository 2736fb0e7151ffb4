"""Streaming jobs that maintain versioned tables and tolerate late data, duplicates and restarts."""
