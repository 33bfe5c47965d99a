"""Batch jobs: publish the aggregate tables, ingest archives, rebuild the games table."""
