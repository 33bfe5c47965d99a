"""Watch the game topics: messages and bad messages hour by hour, and a quarantine table.

Hours are those of the messages' own timestamps. The stream keeps one count
per topic and hour as state and has no watermark, so a message counts in its
own hour however late it comes; the state grows with time alone, not with the
number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawnstorm.functions.messages import decode_game
from pawnstorm.schemas import GAME_FIELDS
from pawnstorm.streaming.consumer import _trigger
from pawnstorm.streaming.snapshots import SnapshotWriter

QUARANTINE_FIELDS = ["topic", "partition", "offset", "timestamp", "value"]


def hourly_health(messages: DataFrame) -> DataFrame:
    """(topic, hour, messages, undecodable, incomplete), for a batch or a stream.

    Undecodable messages are not one whole JSON object in UTF-8; incomplete
    ones are, but lack at least one of the twelve game fields.
    """
    undecodable = F.col("game").isNull()
    incomplete = ~undecodable & F.exists(F.array(*(F.col(f"game.{f}").isNull() for f in GAME_FIELDS)), lambda missing: missing)
    return (messages.select("topic", "timestamp", decode_game("value").alias("game"))
            .groupBy("topic", F.window("timestamp", "1 hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(undecodable).alias("undecodable"), F.count_if(incomplete).alias("incomplete"))
            .select("topic", F.col("window.start").alias("hour"), "messages", "undecodable", "incomplete"))


def start_health(messages: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = None, keep: int | None = None) -> StreamingQuery:
    """Keep the table ``health`` of the newest snapshot under ``out_dir`` current.

    ``keep`` is how many of this run's snapshots stay on disk (all by default).
    """
    snapshots = SnapshotWriter(out_dir, keep)
    writer = (hourly_health(messages).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: snapshots.write(df.sparkSession, batch_id, {"health": df})))
    return _trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every undecodable message, bytes and all, to the Parquet folder ``table`` exactly once."""
    bad = messages.filter(decode_game("value").isNull()).select(*QUARANTINE_FIELDS)
    writer = bad.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
