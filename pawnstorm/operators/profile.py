"""Data profile of the games table: presence, NULLs, distinct values, top values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per requested column: present, null_count, exact distinct_count.

    All present columns are profiled in a single aggregate; absent columns
    give NULL counts.
    """
    present = [c for c in columns if c in df.columns]
    aggs = []
    for c in present:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{len(aggs)}"),
                 F.count_distinct(c).alias(f"n{len(aggs) + 1}")]
    rows = []
    for c in columns:
        if c in present:
            j = present.index(c) * 2
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                 F.col(f"n{j}").cast("long").alias("null_count"),
                                 F.col(f"n{j + 1}").cast("long").alias("distinct_count")))
        else:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                 F.lit(None).cast("long").alias("null_count"),
                                 F.lit(None).cast("long").alias("distinct_count")))
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def cohort_counts(games: DataFrame) -> DataFrame:
    """Games per non-NULL cohort, numbered by count descending then cohort."""
    counts = games.filter(F.col("game_type").isNotNull()).groupBy("game_type").agg(
        F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col("game_type").asc())
    return counts.select(F.row_number().over(order).cast("long").alias("position"), "game_type", "count")


def top_values(df: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """The k most frequent non-NULL values of each column; ties to the lower value.

    The columns are unpivoted into (column_name, value) pairs and counted in one
    aggregate, then a per-column top-k window keeps k rows each.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.withColumn("position", F.row_number().over(order).cast("long"))
        .filter(F.col("position") <= k)
        .select("column_name", "position", "value", "count")
    )


def preview(df: DataFrame, n: int = 3, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows, all columns; sorted first when an order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def approx_unique_ecos(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact games and an estimate of distinct opening codes per cohort (HyperLogLog++)."""
    return games.groupBy("game_type").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.approx_count_distinct("eco", rsd).cast("long").alias("unique_ecos_estimate"),
    )


def length_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact games and approximate median and 90th percentile length per cohort."""
    g = games.filter(F.col("game_type").isNotNull() & F.col("num_moves").isNotNull())
    q = F.percentile_approx("num_moves", [0.5, 0.9], accuracy)
    return g.groupBy("game_type").agg(F.count(F.lit(1)).alias("games"), q.alias("_q")).select(
        "game_type", "games",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )
