"""The batch job's aggregates over the games table.

These keep NULL groups and count every row, the way a SQL ``GROUP BY`` does.
Each is one partial + final aggregate, so hot cohorts or opening codes are
combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions.features import game_phase, opening_family


#: Letters of an opening code that tell buckets of the ranking apart.
CODE_START = 3


def total_games(games: DataFrame) -> DataFrame:
    """One row: the number of games."""
    return games.agg(F.count(F.lit(1)).alias("total_games"))


def opening_stats(games: DataFrame) -> DataFrame:
    """Games and mean length for each (cohort, opening code), NULL groups kept."""
    return (
        games.groupBy("game_type", "eco")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("num_moves").alias("avg_moves"))
        .select("game_type", "eco", opening_family("eco").alias("opening_family"), "count", "avg_moves")
    )


def openings_ranked(stats: DataFrame) -> DataFrame:
    """Opening statistics numbered by count descending, then cohort and code, in that order.

    The code is free text, so no task gets all rows: rows are numbered within
    buckets that share a count, a cohort and the code's first letters, and only
    the buckets' sizes are summed in one place.
    """
    bucket = ["count", "game_type", "start"]
    rows = stats.withColumn("start", F.substring("eco", 1, CODE_START))
    place = [F.col("count").desc(), F.col("game_type").asc_nulls_last(), F.col("start").asc_nulls_last()]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select(F.struct(*bucket).alias("bucket"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*bucket).orderBy(F.col("eco").asc_nulls_last()))
    numbered = rows.withColumn("within", within).join(sizes, F.struct(*bucket).eqNullSafe(F.col("bucket")))
    return numbered.select(
        (F.col("before") + F.col("within")).alias("position"),
        "game_type", "eco", "opening_family", "count", "avg_moves",
    ).orderBy("position")


def phase_stats(games: DataFrame) -> DataFrame:
    """Games for each (cohort, phase), NULL cohort kept."""
    return (
        games.select("game_type", game_phase("num_moves").alias("game_phase"))
        .groupBy("game_type", "game_phase")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def comparison_metrics(games: DataFrame) -> DataFrame:
    """Rows, mean length and exact distinct opening codes per cohort, NULL cohort kept."""
    return games.groupBy("game_type").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.avg("num_moves").alias("avg_moves"),
        F.count_distinct("eco").alias("unique_ecos"),
    )


def game_lengths(games: DataFrame) -> DataFrame:
    """One row per game with its cohort and length; nothing is aggregated."""
    return games.select("game_type", F.col("num_moves").cast("int").alias("num_moves"))


def enrich_games(games: DataFrame) -> DataFrame:
    """Append opening_family and game_phase to decoded games (batch or stream)."""
    return games.withColumns({
        "opening_family": opening_family("eco"),
        "game_phase": game_phase("num_moves"),
    })
