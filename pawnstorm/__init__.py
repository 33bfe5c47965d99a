"""pawnstorm: Spark-native analytics for archives of chess games.

The package reads PGN archives (plain or zstd), labels each game by source,
cohort, opening family and game phase, moves games through two topics into a
Parquet games table with Structured Streaming, and compares the casual and
professional cohorts in batch and as a continuously refreshed report.

Every operator is a plain ``Column -> Column`` or ``DataFrame -> DataFrame``
function; I/O lives in :mod:`pawnstorm.sources` and the jobs in
:mod:`pawnstorm.plans` and :mod:`pawnstorm.streaming`.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming", "jobs"]
