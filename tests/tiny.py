"""A nine-game table with NULLs, boundaries and ties, built by the tests."""

from pyspark.sql import functions as F

from pawnstorm.schemas import GAME_FIELDS, GAME_SCHEMA

# (game_type, eco, opening, num_moves) of nine games.
TINY = [
    ("casual", "B20", "Sicilian", 14),
    ("casual", "B20", "Sicilian", 15),
    ("casual", "C50", "Italian", 40),
    ("casual", "?", "?", 0),
    ("casual", None, None, None),
    ("professional", "D37", "QGD", 39),
    ("professional", "D37", "QGD", 80),
    ("professional", "E60", "KID", 121),
    (None, None, None, None),
]
# Expected opening_family and game_phase of each row above.
LABELS = [("B", "Opening"), ("B", "Middlegame"), ("C", "Endgame"), ("?", "Unknown"), ("Unknown", "Unknown"),
          ("D", "Middlegame"), ("D", "Endgame"), ("E", "Endgame"), ("Unknown", "Unknown")]


def tiny_games(spark, rows=TINY):
    df = spark.createDataFrame(rows, "game_type string, eco string, opening string, num_moves int")
    return df.select(*[F.col(f) if f in df.columns else F.lit(None).cast(GAME_SCHEMA[f].dataType).alias(f)
                       for f in GAME_FIELDS])
