"""History of the headline figures: one row for each micro-batch.

Every micro-batch writes its row under its own id, so a batch that is retried
after a restart replaces its row, and no batch touches an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pawnstorm.operators import report
from pawnstorm.streaming.consumer import _trigger
from pawnstorm.streaming.live_report import keyed_counts

HISTORY_SCHEMA = ("last_message timestamp, messages long, total_games long, pro_avg_moves double, avg_moves_delta double, "
                  "pro_unique_ecos long, unique_ecos_delta long")


def headline(keyed: DataFrame) -> DataFrame:
    """One row: the newest message's time, all messages and the headline figures, from keyed counts."""
    totals = keyed.agg(F.max("last_message").alias("last_message"), F.sum("weight").alias("messages"))
    figures = report.cohort_kpis(report.report_comparison(keyed, "weight"))
    return totals.join(F.broadcast(figures), F.lit(True))  # one row each


def start_history(messages: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Add the figures over all messages so far to the Parquet folder ``table`` after every micro-batch."""
    keyed = keyed_counts(messages, F.max("timestamp").alias("last_message"), keep=("timestamp",))
    writer = (keyed.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: headline(df).coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")))
    return _trigger(writer, trigger).start()
