"""Stream results over the recorded topics equal the batch results over the same messages."""

import pytest

from pawnstorm.jobs import topics
from pawnstorm.operators import report
from tests.helpers import rows

LIVE = {
    "live_report_comparison": "report_comparison",
    "live_cohort_kpis": "cohort_kpis",
    "live_phase_share": "phase_share",
    "live_top_openings": "top_openings",
    "live_family_share": "family_share",
    "live_length_histogram": "length_histogram",
    "live_endgame_rate": "endgame_rate",
    "live_openings": "report_openings",
    "live_family_counts": "family_counts",
}


@pytest.fixture(scope="module")
def batch_tables(spark, data_root):
    games = topics.enrich_games(spark, f"{data_root}/sf0.01")
    return {k: rows(v.collect()) for k, v in report.report_tables(games).items()}


@pytest.mark.parametrize("query", sorted(LIVE))
def test_live_equals_batch(spark, data_root, batch_tables, query):
    got = getattr(topics, query)(spark, f"{data_root}/sf0.01")
    assert rows(got.collect()) == batch_tables[LIVE[query]]


def test_stream_tables_equal_replay(spark, data_root):
    sf = f"{data_root}/sf0.01"
    replay = rows(topics.replay_topics(spark, sf).collect())
    assert rows(topics.enrich_games(spark, sf).collect()) == replay
    assert rows(topics.stream_to_parquet(spark, sf).collect()) == replay
    assert rows(topics.stream_resume(spark, sf).collect()) == replay


def test_subscribe_reads_every_message_once(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = topics.topic_subscribe(spark, sf)
    expected = spark.read.parquet(f"{sf}/game_messages.parquet").select("topic", "partition", "offset", "value")
    assert rows(got.collect()) == rows(expected.collect())
