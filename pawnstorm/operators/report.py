"""The cohort comparison report.

The report drops rows whose grouping keys are NULL and counts the games of a
cohort that carry an opening code. Every report table follows from counts
keyed by (game_type, eco, num_moves), so each function accepts an optional
``weight`` column: with it, a row stands for ``weight`` games. That lets the
live report keep only those keyed counts as streaming state and rebuild the
same tables that the batch report computes from raw games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions.features import family_name, game_phase, opening_family
from pawnstorm.functions.percent import percent_of

COHORTS = ("casual", "professional")
HISTOGRAM_BINS = 50
TOP_K = 10


def _games(weight: str | None):
    """Sum of games: row count, or the sum of the weight column."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")


def keyed_counts(games: DataFrame) -> DataFrame:
    """Games per (game_type, eco, num_moves): the state every report table needs."""
    return games.groupBy("game_type", "eco", "num_moves").agg(F.count(F.lit(1)).alias("weight"))


def report_comparison(games: DataFrame, weight: str | None = None) -> DataFrame:
    """Per cohort: games with an opening code, mean length, distinct codes; NULL cohort dropped."""
    g = games.filter(F.col("game_type").isNotNull())
    if weight is None:
        return g.groupBy("game_type").agg(
            F.count("eco").alias("total_games"),
            F.avg("num_moves").alias("avg_moves"),
            F.count_distinct("eco").alias("unique_ecos"),
        )
    w = F.col(weight)
    n = F.col("num_moves")
    return g.groupBy("game_type").agg(
        F.coalesce(F.sum(F.when(F.col("eco").isNotNull(), w)), F.lit(0)).cast("long").alias("total_games"),
        (F.sum(F.when(n.isNotNull(), n.cast("double") * w)) / F.sum(F.when(n.isNotNull(), w))).alias("avg_moves"),
        F.count_distinct("eco").alias("unique_ecos"),
    )


def report_openings(games: DataFrame, weight: str | None = None) -> DataFrame:
    """Labelled game counts per (cohort, opening code); NULL keys dropped, no top cut."""
    return (
        games.filter(F.col("game_type").isNotNull() & F.col("eco").isNotNull())
        .groupBy("game_type", "eco")
        .agg(_games(weight).alias("count"))
        .withColumn("opening_family", opening_family("eco"))
        .select("game_type", "eco", "opening_family", "count",
                family_name("opening_family").alias("family_name"))
    )


def report_phases(games: DataFrame, weight: str | None = None) -> DataFrame:
    """Games per (cohort, phase), NULL cohort dropped."""
    return (
        games.filter(F.col("game_type").isNotNull())
        .groupBy("game_type", game_phase("num_moves").alias("game_phase"))
        .agg(_games(weight).alias("count"))
    )


def family_counts(openings: DataFrame) -> DataFrame:
    """Sum report_openings up to the family display name for each cohort."""
    return openings.groupBy("game_type", "family_name").agg(F.sum("count").cast("long").alias("count"))


def _share(df: DataFrame, key: str) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy("game_type"))
    return df.select("game_type", key, "count", percent_of(F.col("count"), total).alias("percentage"))


def phase_share(phases: DataFrame) -> DataFrame:
    """Each phase's percent of its cohort, one decimal; Unknown counts in the total."""
    return _share(phases, "game_phase")


def family_share(families: DataFrame) -> DataFrame:
    """Each family's percent of its cohort, one decimal."""
    return _share(families, "family_name")


def endgame_rate(shares: DataFrame) -> DataFrame:
    """The Endgame rows of phase_share, shares computed before the filter."""
    return shares.filter(F.col("game_phase") == "Endgame")


def top_openings(openings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most played codes of each of the two cohorts; ties go to the lower code."""
    order = Window.partitionBy("game_type").orderBy(F.col("count").desc(), F.col("eco").asc())
    return (
        openings.filter(F.col("game_type").isin(*COHORTS))
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= k)
        .drop("_rank")
    )


def length_histogram(games: DataFrame, weight: str | None = None, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Length distribution per cohort on about ``bins`` bins shared by all cohorts.

    lo and hi span every cohort; width = ceil((hi - lo + 1) / bins); a game
    falls in bin lo + floor((n - lo) / width) * width; empty bins are omitted.
    Games are first counted per (cohort, length), map-side combined; that
    table is bounded by the number of distinct lengths, not by games, so the
    shared bounds are taken over it with one whole-table window, in one scan.
    """
    per_length = (
        games.filter(F.col("game_type").isNotNull() & F.col("num_moves").isNotNull())
        .groupBy("game_type", "num_moves")
        .agg(_games(weight).alias("n"))
    )
    everything = Window.partitionBy()
    lo = F.min("num_moves").over(everything).cast("long")
    hi = F.max("num_moves").over(everything).cast("long")
    bounded = per_length.select("game_type", "num_moves", "n", lo.alias("lo"),
                                F.ceil((hi - lo + 1) / F.lit(bins)).cast("long").alias("width"))
    start = F.col("lo") + F.floor((F.col("num_moves") - F.col("lo")) / F.col("width")) * F.col("width")
    return (
        bounded.groupBy("game_type", start.cast("int").alias("bin_start"),
                        (start + F.col("width")).cast("int").alias("bin_end"))
        .agg(F.sum("n").cast("long").alias("count"))
    )


def cohort_kpis(comparison: DataFrame) -> DataFrame:
    """Headline figures from report_comparison: totals, professional figures, deltas.

    A missing cohort, or a NULL mean, counts as 0. Other cohorts are ignored.
    """
    def pick(cohort: str, col: str, kind: str):
        v = F.max(F.when(F.col("game_type") == cohort, F.col(col)))
        return F.coalesce(v, F.lit(0).cast(kind))

    c = comparison.filter(F.col("game_type").isin(*COHORTS))
    return c.agg(
        (pick("casual", "total_games", "long") + pick("professional", "total_games", "long")).alias("total_games"),
        pick("professional", "avg_moves", "double").alias("pro_avg_moves"),
        (pick("professional", "avg_moves", "double") - pick("casual", "avg_moves", "double")).alias("avg_moves_delta"),
        pick("professional", "unique_ecos", "long").alias("pro_unique_ecos"),
        (pick("professional", "unique_ecos", "long") - pick("casual", "unique_ecos", "long")).alias("unique_ecos_delta"),
    )


def cohort_slice(df: DataFrame, game_type: str = "professional") -> DataFrame:
    """Rows of one cohort, matched exactly; a NULL cohort never matches."""
    return df.filter(F.col("game_type") == F.lit(game_type))


def report_tables(games: DataFrame, weight: str | None = None) -> dict[str, DataFrame]:
    """Every table of the report, keyed by name, from games or keyed counts."""
    comparison = report_comparison(games, weight)
    openings = report_openings(games, weight)
    phases = report_phases(games, weight)
    families = family_counts(openings)
    shares = phase_share(phases)
    return {
        "report_comparison": comparison,
        "report_openings": openings,
        "report_phases": phases,
        "family_counts": families,
        "phase_share": shares,
        "family_share": family_share(families),
        "endgame_rate": endgame_rate(shares),
        "top_openings": top_openings(openings),
        "length_histogram": length_histogram(games, weight),
        "cohort_kpis": cohort_kpis(comparison),
    }
