"""Stream game messages into the append-only Parquet games table."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawnstorm.functions.messages import decode_game, decoded_fields
from pawnstorm.operators.aggregates import enrich_games
from pawnstorm.schemas import GAMES_TABLE_FIELDS

DEFAULT_TRIGGER = "10 seconds"


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The twelve decoded game fields of each message, after the ``keep`` columns.

    Every message gives one row; malformed ones give NULL fields.
    """
    return messages.select(*keep, decode_game("value").alias("_game")).select(*keep, *decoded_fields("_game"))


def games_rows(messages: DataFrame) -> DataFrame:
    """Games table rows of messages: twelve decoded fields, then the two labels."""
    return enrich_games(decode_messages(messages)).select(*GAMES_TABLE_FIELDS)


def _trigger(writer, trigger):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def stream_to_parquet(messages: DataFrame, games_path: str, checkpoint: str,
                      trigger: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the stream job: decode, label and append every message to ``games_path``.

    Progress and the sink's commit log make every message land exactly once
    across stops and restarts with the same ``checkpoint``; readers of the
    table see only committed files. ``trigger`` is a processing-time interval
    (10 seconds by default), "availableNow" or "once".
    """
    writer = (
        games_rows(messages).writeStream.format("parquet")
        .outputMode("append")
        .option("path", games_path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def run_until_drained(messages: DataFrame | Callable[[int], DataFrame], games_path: str, checkpoint: str,
                      poll_seconds: float = 0.1) -> int:
    """Run the stream job in stop-and-restart rounds until a round finds nothing new.

    Each round starts from the checkpoint and is stopped as soon as it has
    processed input, possibly in the middle of its next batch; that batch is
    redone by the next round and the sink's commit log keeps it from landing
    twice. Rate limits on the source (files or offsets per trigger) decide how
    much a batch takes. ``messages`` may be a function that gives the stream of
    each round, counted from 0: with limits that grow from round to round, the
    number of restarts stays small however long the backlog is. Returns the
    number of rounds that processed input.
    """
    rounds = 0
    while True:
        stream = messages(rounds) if callable(messages) else messages
        q = stream_to_parquet(stream, games_path, checkpoint, trigger="availableNow")
        while q.isActive and not any(p["numInputRows"] > 0 for p in q.recentProgress):
            time.sleep(poll_seconds)
        q.stop()
        q.awaitTermination()
        if not any(p["numInputRows"] > 0 for p in q.recentProgress):
            return rounds
        rounds += 1
