"""Merge landed games and the topics' messages into one table without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.operators.merge import merge_games, no_game
from pawnstorm.plans.writes import write_tables
from pawnstorm.streaming.consumer import decode_messages

ORIGIN = ["topic", "partition", "offset", "value"]


def merge_feeds(landed: DataFrame, messages: DataFrame, games_path: str, quarantine_path: str, known: DataFrame | None = None) -> None:
    """Write the merged games to ``games_path`` and what is no game to ``quarantine_path``, one row for each.

    ``known`` is the games table of an earlier run, into which the new games
    are merged; it must not lie at ``games_path``. Quarantined messages keep
    their place in the topic and their bytes; landed rows have neither.
    """
    decoded = decode_messages(messages, tuple(ORIGIN))
    feeds = [landed, decoded] if known is None else [known, landed, decoded]
    lost = landed.filter(no_game()).select(*(F.lit(None).cast(decoded.schema[c].dataType).alias(c) for c in ORIGIN))
    write_tables({games_path: merge_games(*feeds), quarantine_path: lost.unionByName(decoded.filter(no_game()).select(*ORIGIN))})
