"""Structured Streaming jobs: topics to the games table, and the live report."""
