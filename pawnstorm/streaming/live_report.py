"""Keep the cohort comparison report current as messages arrive.

The stream keeps one count per (game_type, eco, num_moves) as state; the
number of keys is bounded by cohorts x codes x lengths, not by games, so no
watermark is needed. After every micro-batch the complete keyed counts are
turned into all report tables with the same functions as the batch report
(weighted by the counts) and written as a snapshot under the batch id, so a
retried batch simply rewrites its own snapshot.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawnstorm.operators import report
from pawnstorm.streaming.consumer import _trigger, decode_messages
from pawnstorm.streaming.snapshots import SnapshotWriter, read_snapshot


def report_from_counts(keyed: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The report tables ``names`` (all by default), computed from keyed counts."""
    tables = report.report_tables(keyed, weight="weight")
    return tables if names is None else {n: tables[n] for n in names}


def write_report(keyed: DataFrame, batch_id: int, writer: SnapshotWriter, names: list[str] | None = None) -> None:
    """Write one micro-batch's report; the counts are computed once for all its tables."""
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keyed.count()
        writer.write(keyed.sparkSession, batch_id, report_from_counts(keyed, names))
    finally:
        keyed.unpersist()


def keyed_counts(messages: DataFrame, *more: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Games per cohort, opening code and length, as ``weight``, and further aggregates over the ``keep`` columns."""
    return decode_messages(messages, keep).groupBy("game_type", "eco", "num_moves").agg(F.count(F.lit(1)).alias("weight"), *more)


def start_live_report(messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str | None = None, tables: list[str] | None = None,
                      keep: int | None = None) -> StreamingQuery:
    """Start the live report over a message stream.

    The keyed counts are kept in ``spark.sql.shuffle.partitions`` state
    partitions, fixed by the checkpoint when the query first starts. The
    state is bounded by the key space, so start it with a modest partition
    count rather than the width used for shuffling whole tables. ``tables``
    names the report tables to keep current (all of them by default), and
    ``keep`` how many of this run's reports stay on disk (all by default).
    """
    snapshots = SnapshotWriter(out_dir, keep)
    writer = (
        keyed_counts(messages).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_report(df, batch_id, snapshots, tables))
    )
    return _trigger(writer, trigger).start()


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """One table of the newest report, or None if there is none yet."""
    return read_snapshot(spark, out_dir, name)
