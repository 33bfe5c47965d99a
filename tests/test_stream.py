"""The stream job and the live report across restarts from one checkpoint."""

import os

from pyspark.sql import functions as F

from pawnstorm.functions.messages import encode_game
from pawnstorm.jobs import topics
from pawnstorm.operators import report
from pawnstorm.schemas import GAME_FIELDS, GAMES_TABLE_FIELDS
from pawnstorm.sources.games_table import read_games
from pawnstorm.sources.topics import TopicTransport
from pawnstorm.streaming import consumer, live_report
from tests.helpers import rows
from tests.tiny import TINY, tiny_games


def _publish(spark, transport, games):
    topic = F.when(F.col("game_type") == "professional", "chess.games.professional").otherwise("chess.games.casual")
    msgs = games.select(topic.alias("topic"), F.lit(None).cast("binary").alias("key"),
                        encode_game(GAME_FIELDS).alias("value"))
    transport.publish(msgs)


def _run(spark, transport, work):
    stream = transport.subscribe(spark)
    q = consumer.stream_to_parquet(stream, f"{work}/games", f"{work}/ck", trigger="availableNow")
    q.awaitTermination()
    lq = live_report.start_live_report(transport.subscribe(spark), f"{work}/report", f"{work}/lck",
                                       trigger="availableNow")
    lq.awaitTermination()
    games = read_games(spark, f"{work}/games")
    kpis = live_report.read_report_table(spark, f"{work}/report", "cohort_kpis")
    return games, kpis


def test_stream_scenario(spark, scratch):
    transport = TopicTransport("parquet", f"{scratch}/topics")
    _publish(spark, transport, tiny_games(spark, TINY[:5]))
    games, kpis = _run(spark, transport, scratch)
    assert games.count() == 5
    assert rows(kpis.collect()) == [(4, 0.0, -17.25, 0, -3)]

    games2, kpis2 = _run(spark, transport, scratch)
    assert rows(games2.collect()) == rows(games.collect())

    _publish(spark, transport, tiny_games(spark, TINY[5:]))
    games, kpis = _run(spark, transport, scratch)
    assert games.count() == 9
    assert rows(kpis.collect()) == [(7, 80.0, 62.75, 2, -1)]
    batch = report.report_tables(tiny_games(spark))
    for name in batch:
        live = live_report.read_report_table(spark, f"{scratch}/report", name)
        assert rows(live.collect()) == rows(batch[name].collect()), name

    tiny_games(spark, TINY[:1]).write.parquet(f"{scratch}/stray")
    stray = [f for f in os.listdir(f"{scratch}/stray") if f.endswith(".parquet")][0]
    os.link(f"{scratch}/stray/{stray}", f"{scratch}/games/stray-{stray}")
    assert read_games(spark, f"{scratch}/games").count() == 9

    _publish(spark, transport, tiny_games(spark))
    games, _ = _run(spark, transport, scratch)
    assert games.count() == 18


def test_stop_and_restart_loses_and_repeats_nothing(spark, scratch):
    transport = TopicTransport("parquet", f"{scratch}/topics")
    for i in range(0, 9, 3):
        _publish(spark, transport, tiny_games(spark, TINY[i:i + 3]))
    stream = transport.subscribe(spark, max_per_trigger=1)
    rounds = consumer.run_until_drained(stream, f"{scratch}/games", f"{scratch}/ck")
    assert rounds > 1
    assert read_games(spark, f"{scratch}/games").count() == 9
    assert consumer.run_until_drained(stream, f"{scratch}/games", f"{scratch}/ck") == 0
    table = spark.read.parquet(f"{scratch}/games")
    assert table.columns == GAMES_TABLE_FIELDS
    assert rows(table.select(*GAME_FIELDS).collect()) == rows(tiny_games(spark).collect())


def test_restarts_grow_slower_than_the_files(spark, scratch, monkeypatch):
    """Twenty files of made-up messages need no more than six restarts."""
    messages = spark.range(40).selectExpr(
        "'chess.games.casual' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", "CAST(NULL AS binary) AS key",
        """CAST('{"event":"game ' || id || '"}' AS binary) AS value""")
    messages.repartition(20).write.parquet(f"{scratch}/game_messages.parquet")
    started = []
    start = consumer.stream_to_parquet
    monkeypatch.setattr(consumer, "stream_to_parquet", lambda *a, **b: started.append(1) or start(*a, **b))
    found = topics.stream_resume(spark, scratch)
    assert sorted(r.event for r in found.select("event").collect()) == sorted(f"game {i}" for i in range(40))
    assert 2 < len(started) <= 7
