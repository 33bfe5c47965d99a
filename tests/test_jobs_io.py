"""Jobs that write: the aggregate tables, and the games table reader's edge cases."""

import os

from pyspark.sql import functions as F

from pawnstorm.plans.aggregates_job import AGGREGATE_TABLES, publish_aggregates
from pawnstorm.schemas import GAME_FIELDS
from pawnstorm.sources.games_table import read_games
from tests.helpers import rows
from tests.tiny import tiny_games


def test_publish_writes_four_tables_and_skips_empty_input(spark, scratch):
    out = os.path.join(scratch, "aggregations")
    assert publish_aggregates(tiny_games(spark), out) is True
    for name in AGGREGATE_TABLES:
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    ranked = [r["count"] for r in spark.read.parquet(f"{out}/opening_stats").collect()]
    assert ranked == sorted(ranked, reverse=True)
    assert spark.read.parquet(f"{out}/game_length_stats").count() == 9
    before = rows(spark.read.parquet(f"{out}/comparison_metrics").collect())
    assert publish_aggregates(tiny_games(spark).filter(F.lit(False)), out) is False
    assert rows(spark.read.parquet(f"{out}/comparison_metrics").collect()) == before


def test_publish_replaces_earlier_outputs(spark, scratch):
    out = os.path.join(scratch, "aggregations")
    publish_aggregates(tiny_games(spark), out)
    publish_aggregates(tiny_games(spark).filter(F.col("game_type") == "casual"), out)
    got = {r.game_type for r in spark.read.parquet(f"{out}/comparison_metrics").collect()}
    assert got == {"casual"}


def test_games_table_missing_or_empty_is_no_data(spark, scratch):
    missing = read_games(spark, os.path.join(scratch, "nothing-here"))
    assert missing.columns == GAME_FIELDS and missing.count() == 0
    empty_dir = os.path.join(scratch, "empty")
    os.makedirs(empty_dir)
    empty = read_games(spark, empty_dir)
    assert empty.columns == GAME_FIELDS and empty.count() == 0


def test_games_table_keeps_declared_order_and_types(spark, scratch):
    path = os.path.join(scratch, "games")
    g = tiny_games(spark)
    g.select(*reversed(g.columns)).withColumn("num_moves", F.col("num_moves").cast("int")).write.parquet(path)
    got = read_games(spark, path)
    assert got.columns == GAME_FIELDS
    assert dict(got.dtypes)["num_moves"] == "int"
    assert rows(got.collect()) == rows(g.collect())
