"""Ingest: route archive files by name, parse their games, encode messages, count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions.messages import encode_game
from pawnstorm.functions.routing import classify_source
from pawnstorm.schemas import GAME_FIELDS, MESSAGE_FIELDS, PARSED_FIELDS
from pawnstorm.sources import archive
from pawnstorm.operators.aggregates import enrich_games

ROUTE_FIELDS = ["source", "game_type", "topic"]


def classify_files(files: DataFrame) -> DataFrame:
    """Each listed file with its source, cohort and topic (NULL if unroutable)."""
    return files.withColumn("_route", classify_source("file_name")).withColumns(
        {c: F.col(f"_route.{c}") for c in ROUTE_FIELDS}
    ).drop("_route")


def routed_files(files: DataFrame) -> DataFrame:
    """Listed files that route to a topic; unroutable files are never opened."""
    return classify_files(files).filter(F.col("topic").isNotNull())


def route_games(files: DataFrame) -> DataFrame:
    """Games of routable files: file_name, game_no, topic, thirteen fields, source, game_type.

    Routing is decided per file before any byte is decoded, and the file's
    labels travel with its records, so no join is needed.
    """
    games = archive.scan_archives(routed_files(files), keep=("file_name", "source", "game_type", "topic"))
    return games.select("file_name", "game_no", "topic", *PARSED_FIELDS, "source", "game_type")


def route_parsed(parsed: DataFrame) -> DataFrame:
    """Stamp parsed games (file_name, game_no, thirteen fields) with their file's
    route and drop the games of unroutable files; the route_games layout."""
    routed = classify_files(parsed).filter(F.col("topic").isNotNull())
    return routed.select("file_name", "game_no", "topic", *PARSED_FIELDS, "source", "game_type")


def encode_messages(routed: DataFrame) -> DataFrame:
    """topic and UTF-8 JSON value of each routed game, with its source and cohort."""
    return routed.select("topic", encode_game(MESSAGE_FIELDS).alias("value"))


def games_from_routed(routed: DataFrame) -> DataFrame:
    """Games table rows straight from routed games: twelve fields and two labels."""
    return enrich_games(routed.select(*GAME_FIELDS))


def counts_per_file(routed: DataFrame, games: DataFrame) -> DataFrame:
    """Games of each routed file (0 if none) beside the total over all files.

    The per-file table has one row per file, so the total is a whole-table
    window over it rather than a second pass over the games.
    """
    per_file = games.groupBy("file_name").agg(F.count(F.lit(1)).alias("games"))
    counted = (
        routed.select("file_name", "topic")
        .join(per_file, "file_name", "left")
        .withColumn("games", F.coalesce(F.col("games"), F.lit(0)).cast("long"))
    )
    total = F.sum("games").over(Window.partitionBy()).cast("long")
    return counted.select("file_name", "topic", "games", total.alias("total_games"))


def ingest_counts(files: DataFrame) -> DataFrame:
    """Games read from each routed file (0 if none) and the total over all files.

    Counting needs only the split into game records, not the parse.
    """
    routed = routed_files(files)
    return counts_per_file(routed, archive.split_records(routed))
