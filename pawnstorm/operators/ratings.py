"""Player ratings on the Elo scale, from game results alone.

Every player's rating satisfies one equation: the points scored, plus one, are
the points expected from the player's games and two more games against an
opponent rated 1500. The equations hold together, so ratings are solved for by
Newton's method. Each of its steps solves a sparse linear system by conjugate
gradients, whose products are a join of the pairings with the players and an
aggregate. All state lives in tables; only a few sums reach the driver.

The tables are bucketed by player, so joins move no rows. A product shuffles
one number for each pairing, and new ratings are sent along each pairing once.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.plans.workspace import new_workspace

CENTRE = 1500.0
SCALE = math.log(10) / 400  # of the Elo curve
TOLERANCE = 0.0005  # of a rating, from its solution
STEP_ACCURACY = 1e-3  # of a linear system, in squares
LONGEST_STEP = 400.0
MOST_STEPS = 100

NO_PLAYER = ("", "?")
POINTS = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}  # White's, by result


def white_points(result: str = "result") -> Column:
    """White's points for a game; NULL for a game without one of the three results."""
    found = F
    for value, points in POINTS.items():
        found = found.when(F.col(result) == value, F.lit(points))
    return found


def decided_games(games: DataFrame) -> DataFrame:
    """(game_type, white, black, points) of the games that count, outer spaces of names removed."""
    white, black = F.trim("white"), F.trim("black")
    return games.select("game_type", white.alias("white"), black.alias("black"), white_points().alias("points")).filter(
        F.col("game_type").isNotNull() & F.col("points").isNotNull() & (F.col("white") != F.col("black"))
        & ~F.col("white").isin(*NO_PLAYER) & ~F.col("black").isin(*NO_PLAYER))


def pairings(games: DataFrame) -> DataFrame:
    """(game_type, player, opponent, games, score) of all who met, one row for each side."""
    met = decided_games(games).groupBy("game_type", "white", "black").agg(F.count("*").alias("games"), F.sum("points").alias("score"))
    sides = F.array(F.struct(F.col("white").alias("player"), F.col("black").alias("opponent"), "games", "score"),
                    F.struct(F.col("black").alias("player"), F.col("white").alias("opponent"), "games", (F.col("games") - F.col("score")).alias("score")))
    return (met.select("game_type", F.explode(sides).alias("side")).select("game_type", "side.*")
            .groupBy("game_type", "player", "opponent").agg(F.sum("games").alias("games"), F.sum("score").alias("score")))


def expected(difference: Column) -> Column:
    """Points expected from a game against an opponent rated lower by ``difference``."""
    return 1 / (1 + F.exp(-SCALE * difference))


class _Tables:
    """The solver's tables, each written once under the shared folder and bucketed by its first column."""

    def __init__(self, spark):
        self.spark, self.folder, self.count = spark, new_workspace(spark, "ratings"), 0
        self.name = f"ratings_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back."""
        self.count += 1
        by, name = df.columns[0], f"{self.name}_{self.count}"
        (df.repartition(self.buckets, by).write.bucketBy(self.buckets, by).sortBy(by)
         .option("path", f"{self.folder}/{self.count}").format("parquet").saveAsTable(name))
        return self.spark.table(name)

    def plain(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back without buckets, so that it outlives ``close``."""
        self.count += 1
        df.write.parquet(f"{self.folder}/{self.count}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.count}")

    def close(self) -> None:
        """Take the tables out of the catalog; their files stay with the job's folder."""
        for i in range(1, self.count + 1):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_{i}")


def _numbered_players(met: DataFrame, tables: _Tables) -> tuple[DataFrame, int]:
    """(id, game_type, player, games, score) of all players, and the seed that gives each an id of its own."""
    sides = F.array(F.struct(F.col("white").alias("player"), "points"), F.struct(F.col("black").alias("player"), (1 - F.col("points")).alias("points")))
    players = (met.select("game_type", F.explode(sides).alias("side")).groupBy("game_type", "side.player")
               .agg(F.count("*").alias("games"), F.sum("side.points").alias("score")))
    seed = 0
    while True:
        found = tables.save(players.select(_player_id(seed, "player").alias("id"), "*"))
        if found.groupBy("id").count().filter("count > 1").isEmpty():
            return found, seed
        seed += 1


def _player_id(seed: int, name: str) -> Column:
    return F.xxhash64(F.lit(seed), "game_type", name)


def _levelled(ratings: DataFrame, tables: _Tables) -> DataFrame:
    """Shift the ratings of each pool towards the level that the sum of its equations asks for.

    In that sum all games between players cancel out: against 1500, the players
    of a pool expect half a point on average.
    """
    even = expected(F.col("rating") - CENTRE)
    shift = F.sum(0.5 - even) / F.sum(SCALE * even * (1 - even))
    levels = tables.plain(ratings.groupBy("game_type").agg(_limited(shift).alias("shift")))
    return ratings.join(levels, "game_type").select("id", "game_type", (F.col("rating") + F.col("shift")).alias("rating"))


def _limited(change: Column) -> Column:
    return F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), change))


def _newton_step(state: DataFrame, links: DataFrame, size: float, tables: _Tables) -> DataFrame:
    """Solve for ``move``, the change of every rating, by conjugate gradients; ``size`` is the squared error to begin with."""
    start, at = size, state.select("id", "slope", F.lit(0.0).alias("move"), F.col("error").alias("left"), (F.col("error") / F.col("slope")).alias("way"))
    weight = SCALE * F.col("games") * F.col("even") * (1 - F.col("even"))
    for _ in range(MOST_STEPS):
        pulled = links.join(at.select(F.col("id").alias("player"), "way"), "player").groupBy(F.col("opponent").alias("id")).agg(F.sum(weight * F.col("way")).alias("pull"))
        at = tables.save(at.join(pulled, "id").withColumn("turn", F.col("slope") * F.col("way") - F.col("pull")).drop("pull"))
        along, cross, square = at.agg(F.sum(F.col("way") * F.col("turn")), F.sum(F.col("left") * F.col("turn") / F.col("slope")),
                                      F.sum(F.col("turn") * F.col("turn") / F.col("slope"))).head()
        step = size / along
        now = max(size - 2 * step * cross + step * step * square, 0.0)
        left = F.col("left") - step * F.col("turn")
        at = at.select("id", "slope", (F.col("move") + step * F.col("way")).alias("move"), left.alias("left"),
                       (left / F.col("slope") + now / size * F.col("way")).alias("way"))
        size = now
        if size <= STEP_ACCURACY * start:
            return at.select("id", "move")
    raise RuntimeError("ratings: a linear system did not converge")


def player_ratings(games: DataFrame) -> DataFrame:
    """(game_type, player, games, score, rating) of every player of each cohort.

    Games count if they have a cohort, a decisive or drawn result and two
    different players; NULL, '' and '?' are no players, and outer spaces of
    names do not count. Ratings lie within 0.05 % of the solution: the error of
    each is bounded by what its equation misses over the slope that the two
    extra games give it.
    """
    tables = _Tables(games.sparkSession)
    try:
        return _solved(decided_games(games), tables)
    finally:
        tables.close()


def _solved(met: DataFrame, tables: _Tables) -> DataFrame:
    players, seed = _numbered_players(met, tables)
    white, black = _player_id(seed, "white"), _player_id(seed, "black")
    pairs = met.groupBy(F.least(white, black).alias("a"), F.greatest(white, black).alias("b")).agg(F.count("*").alias("games"))
    sides = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("opponent")), F.struct(F.col("b").alias("id"), F.col("a").alias("opponent")))
    edges = tables.save(pairs.select(F.explode(sides).alias("side"), "games").select("side.*", "games"))

    # The rating that opponents of 1500 would give is a good start.
    first = CENTRE + F.log((F.col("score") + 1) / (F.col("games") - F.col("score") + 1)) / SCALE
    ratings = players.select("id", "game_type", first.alias("rating"))
    for _ in range(MOST_STEPS):
        ratings = tables.save(_levelled(ratings, tables))
        # Each player sends its rating to its opponents, who then know what to expect from their games.
        sent = edges.join(ratings.select("id", "rating"), "id").select(F.col("opponent").alias("player"), F.col("id").alias("opponent"), "games", F.col("rating").alias("other"))
        links = tables.save(sent.repartition(tables.buckets, "player").join(ratings.select(F.col("id").alias("player"), "rating"), "player")
                            .select("player", "opponent", "games", expected(F.col("rating") - F.col("other")).alias("even")))
        points = F.col("games") * F.col("even")
        sums = links.groupBy(F.col("player").alias("id")).agg(F.sum(points).alias("points"), F.sum(SCALE * points * (1 - F.col("even"))).alias("weight"))
        extra = expected(F.col("rating") - CENTRE)
        own_slope = 2 * SCALE * extra * (1 - extra)
        state = tables.save(players.select("id", "score").join(ratings, "id").join(sums, "id")
                            .select("id", "rating", (F.col("score") + 1 - F.col("points") - 2 * extra).alias("error"),
                                    (F.col("weight") + own_slope).alias("slope"), own_slope.alias("own_slope")))
        allowed = TOLERANCE * F.greatest(F.abs("rating"), F.lit(100.0))
        size, far = state.agg(F.sum(F.col("error") * F.col("error") / F.col("slope")), F.max(F.abs("error") / F.col("own_slope") / allowed)).head()
        if not far or far <= 1:
            return tables.plain(players.join(state.select("id", "rating"), "id").select("game_type", "player", "games", "score", "rating"))
        moved = _newton_step(state, links, size, tables)
        ratings = ratings.join(moved, "id").select("id", "game_type", (F.col("rating") + _limited(F.col("move"))).alias("rating"))
    raise RuntimeError("ratings did not converge")
