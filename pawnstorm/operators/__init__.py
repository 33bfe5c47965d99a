"""DataFrame operators over the games table: batch statistics, report, profile, ingest."""
