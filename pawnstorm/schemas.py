"""Declared schemas of the game records as they move through the system."""

from pyspark.sql import types as T

S = T.StringType()

# The thirteen fields the PGN parser yields for one game, in parser order.
PARSED_FIELDS = [
    "event", "white", "black", "result", "eco", "opening", "time_control",
    "date", "white_elo", "black_elo", "termination", "moves", "num_moves",
]

# Message body keys: the parsed game, then the file's source and cohort.
MESSAGE_FIELDS = PARSED_FIELDS + ["source", "game_type"]

# The twelve fields the stream decodes from a message, in table order.
GAME_FIELDS = [
    "source", "game_type", "event", "white", "black", "result", "eco",
    "opening", "time_control", "moves", "num_moves", "date",
]

GAME_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "num_moves" else S, True) for n in GAME_FIELDS]
)

# The games table: the decoded game plus its two labels.
LABEL_FIELDS = ["opening_family", "game_phase"]
GAMES_TABLE_FIELDS = GAME_FIELDS + LABEL_FIELDS
GAMES_TABLE_SCHEMA = T.StructType(
    GAME_SCHEMA.fields + [T.StructField(n, S, True) for n in LABEL_FIELDS]
)

# A message on a game topic, as a Kafka source presents it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Output columns of a parsed archive scan: file, game number, parsed fields.
SCAN_FIELDS = ["file_name", "game_no"] + PARSED_FIELDS
