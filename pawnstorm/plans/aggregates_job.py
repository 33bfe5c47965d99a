"""Publish the four aggregate tables of the games table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.operators import aggregates
from pawnstorm.plans.writes import write_tables

AGGREGATE_TABLES = ("opening_stats", "game_length_stats", "phase_stats", "comparison_metrics")


def publish_aggregates(games: DataFrame, out_dir: str) -> bool:
    """Replace ``out_dir/{opening_stats, game_length_stats, phase_stats, comparison_metrics}``.

    Only the three analysed columns are cached, once, for the four writes.
    A missing or empty games table writes nothing and leaves earlier outputs
    as they are; the return value tells whether anything was written. Errors
    propagate to the caller.
    """
    slim = games.select("game_type", "eco", "num_moves")
    if slim.isEmpty():
        return False
    slim = slim.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_tables({
            f"{out_dir}/opening_stats": aggregates.opening_stats(slim).orderBy(F.col("count").desc()),
            f"{out_dir}/game_length_stats": aggregates.game_lengths(slim),
            f"{out_dir}/phase_stats": aggregates.phase_stats(slim),
            f"{out_dir}/comparison_metrics": aggregates.comparison_metrics(slim),
        })
    finally:
        slim.unpersist()
    return True
