"""Feed health, the report's history and the snapshots that streams leave."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from pawnstorm.jobs import topics
from pawnstorm.operators import report
from pawnstorm.schemas import GAME_FIELDS, MESSAGE_SCHEMA
from pawnstorm.sources.topics import recorded_messages_stream
from pawnstorm.streaming import feed_health, report_history
from pawnstorm.streaming.snapshots import SnapshotWriter, newest_snapshot, read_snapshot
from tests.helpers import rows


def kind(value):
    """undecodable, incomplete or good, by Python's own JSON reader."""
    try:
        game = json.loads(bytes(value).decode("utf-8"))
    except (TypeError, ValueError):
        return "undecodable"
    if not isinstance(game, dict):
        return "undecodable"
    n = game.get("num_moves")
    whole = all(game.get(f) is not None for f in GAME_FIELDS) and isinstance(n, int) and not isinstance(n, bool)
    return "good" if whole else "incomplete"


def plain_health(messages):
    counts = Counter()
    for m in messages:
        hour = m.timestamp.replace(minute=0, second=0, microsecond=0)
        counts.update([(m.topic, hour, "all"), (m.topic, hour, kind(m.value))])
    return rows((t, h, n, counts[t, h, "undecodable"], counts[t, h, "incomplete"]) for (t, h, k), n in counts.items() if k == "all")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_health_equals_plain_counts(spark, data_root, sf):
    messages = spark.read.parquet(f"{data_root}/{sf}/game_messages.parquet").collect()
    assert rows(topics.feed_health(spark, f"{data_root}/{sf}").collect()) == plain_health(messages)


def test_late_messages_and_restarts(spark, scratch):
    start = datetime(2024, 3, 5, 12, 30)
    # Made-up messages; the third file comes a week late.
    sent = [[("t", 0, 0, start, None, b"{}"), ("t", 0, 1, start, None, b"\xff{}")], [("t", 0, 2, start + timedelta(days=7), None, b"[1]")],
            [("t", 0, 3, start, None, None), ("u", 0, 0, start, None, b'{"eco":"A00"}')]]
    for i, messages in enumerate(sent):
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for _ in range(2):  # the second run finds nothing new
            stream = recorded_messages_stream(spark, f"{scratch}/in")
            feed_health.start_health(stream, f"{scratch}/out", f"{scratch}/c1", "availableNow").awaitTermination()
            feed_health.start_quarantine(stream, f"{scratch}/bad", f"{scratch}/c2", "availableNow").awaitTermination()
        seen = spark.read.parquet(f"{scratch}/in").collect()
        assert rows(read_snapshot(spark, f"{scratch}/out", "health").collect()) == plain_health(seen)
        assert rows(spark.read.parquet(f"{scratch}/bad").collect()) == rows(
            (m.topic, m.partition, m.offset, m.timestamp, m.value) for m in seen if kind(m.value) == "undecodable")


def test_history_equals_batch_report_of_each_week(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    history = sorted(topics.live_report_history(spark, tables_dir).collect())
    messages = spark.read.parquet(f"{tables_dir}/game_messages.parquet")
    times = [m.timestamp for m in messages.collect()]
    mondays = sorted({(t - timedelta(days=t.weekday())).date() for t in times})
    assert [r.week for r in history] == mondays
    for r in history[:2] + history[-1:]:
        end = datetime.combine(r.week, datetime.min.time()) + timedelta(days=7)
        assert r.messages == sum(t < end for t in times)
        until = messages.filter(messages.timestamp < end.replace(tzinfo=timezone.utc).isoformat())
        games = topics.consumer.games_rows(until)
        assert rows([r[2:]]) == rows(report.cohort_kpis(report.report_comparison(games)).collect())


def test_retried_batch_keeps_one_row(spark, scratch):
    keyed = spark.createDataFrame([("casual", "A00", 10, 3, datetime(2024, 1, 2))], "game_type string, eco string, num_moves int, weight long, last_message timestamp")
    for _ in range(2):
        report_history.headline(keyed).write.mode("overwrite").parquet(f"{scratch}/h/batch=0")
    assert [r.messages for r in spark.read.parquet(f"{scratch}/h").collect()] == [3]


def test_snapshots_keep_the_newest(spark, scratch):
    assert newest_snapshot(spark, scratch) is None and read_snapshot(spark, scratch, "t") is None
    SnapshotWriter(scratch).write(spark, 0, {"t": spark.range(1)})
    writer = SnapshotWriter(scratch, keep=2)
    for i in (1, 2, 2, 3, 4):
        writer.write(spark, i, {"t": spark.range(i)})
    assert read_snapshot(spark, scratch, "t").count() == 4
    assert sorted(d for d in os.listdir(scratch) if d.startswith("batch")) == ["batch=0", "batch=3", "batch=4"]
    with pytest.raises(ValueError):
        SnapshotWriter(scratch, keep=0)
