"""How cohorts open their games: an explorer of first moves and a contrast of opening codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions.features import OPENING_BELOW
from pawnstorm.operators.ratings import white_points


def _won(result: str) -> Column:
    return F.count_if(F.col("result") == result)


def opening_explorer(games: DataFrame, plies: int = OPENING_BELOW - 1) -> DataFrame:
    """(game_type, line, plies, games, white_wins, draws, black_wins) of every sequence of up to ``plies`` first moves.

    Games without a cohort or moves are left out. Each task adds up its own
    games before anything is shuffled.
    """
    first = F.slice(F.filter(F.split("moves", " "), lambda m: m != ""), 1, plies)
    moves = games.filter("game_type IS NOT NULL").select("game_type", "result", first.alias("first")).filter(F.size("first") > 0)
    lines = moves.select("game_type", "result", F.explode(F.sequence(F.lit(1), F.size("first"))).alias("plies"), "first")
    return (lines.groupBy("game_type", F.array_join(F.slice("first", 1, F.col("plies")), " ").alias("line"), "plies")
            .agg(F.count(F.lit(1)).alias("games"), _won("1-0").alias("white_wins"), _won("1/2-1/2").alias("draws"), _won("0-1").alias("black_wins")))


def opening_contrast(games: DataFrame) -> DataFrame:
    """For each opening code: both cohorts' games and percentages, how far they differ, and White's mean score.

    ``z`` is the difference of the shares in standard errors; beyond 2 or so it
    is more than chance. Figures with nothing to divide by are NULL.
    """
    def of(cohort: str, value: Column) -> Column:
        return F.when(F.col("game_type") == cohort, value)

    known = games.filter(F.col("game_type").isin("casual", "professional") & F.col("eco").isNotNull())
    casual, pro = (F.count(of(c, F.lit(1))) for c in ("casual", "professional"))
    c, p = (F.lit(n).cast("double") for n in known.agg(casual, pro).head())
    codes = known.groupBy("eco").agg(casual.alias("casual_games"), pro.alias("pro_games"),
                                     F.avg(of("casual", white_points())).alias("casual_white_score"),
                                     F.avg(of("professional", white_points())).alias("pro_white_score"))
    casual_share, pro_share = F.try_divide("casual_games", c), F.try_divide("pro_games", p)
    both = F.try_divide(F.col("casual_games") + F.col("pro_games"), c + p)
    error = F.sqrt(both * (1 - both) * (F.try_divide(F.lit(1.0), p) + F.try_divide(F.lit(1.0), c)))
    return codes.select("eco", "casual_games", "pro_games", (100 * casual_share).alias("casual_pct"), (100 * pro_share).alias("pro_pct"),
                        F.try_divide(pro_share - casual_share, error).alias("z"), "casual_white_score", "pro_white_score")
