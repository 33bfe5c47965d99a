"""Merging of feeds that repeat games into a table that holds each game once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.operators.aggregates import enrich_games
from pawnstorm.schemas import GAME_FIELDS


def no_game() -> Column:
    """Whether a row is NULL in every game field."""
    return F.coalesce(*(F.col(f).cast("string") for f in GAME_FIELDS)).isNull()


def merge_games(*feeds: DataFrame) -> DataFrame:
    """Each distinct game of ``feeds`` once, with its two labels and the number of its ``copies``.

    Games are equal if all twelve fields are; NULL equals NULL. A feed that is
    itself a merged table brings its copies along, so merging new games into an
    earlier result is the same as merging everything at once. Rows that are
    NULL in every field are no games.
    """
    rows = [f.select(*GAME_FIELDS, (F.col("copies") if "copies" in f.columns else F.lit(1)).cast("long").alias("copies")) for f in feeds]
    merged = reduce(DataFrame.unionByName, rows).filter(~no_game()).groupBy(*GAME_FIELDS).agg(F.sum("copies").alias("copies"))
    labelled = enrich_games(merged)
    return labelled.select(*(c for c in labelled.columns if c != "copies"), "copies")
