"""Merging feeds into a table that holds each game once."""

from collections import Counter

import pytest

from pawnstorm.functions.messages import encode_game
from pawnstorm.jobs import topics
from pawnstorm.operators.merge import merge_games
from pawnstorm.plans.merge_job import merge_feeds
from pawnstorm.schemas import GAME_FIELDS, LABEL_FIELDS, MESSAGE_SCHEMA
from tests.helpers import rows
from tests.tiny import TINY, tiny_games

NOTHING = (None,) * 12


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_plain_counts(spark, data_root, sf):
    tables_dir = f"{data_root}/{sf}"
    counts = Counter(tuple(r) for r in topics.union_feeds(spark, tables_dir).collect())
    got = topics.dedupe_games(spark, tables_dir)
    assert got.columns == [*GAME_FIELDS, *LABEL_FIELDS, "copies"]
    counts.pop(NOTHING, None)
    assert rows((*r[:12], r.copies) for r in got.collect()) == rows((*game, n) for game, n in counts.items())


def test_merging_again_changes_only_copies(spark):
    games_ = tiny_games(spark)
    once = merge_games(games_)
    again = merge_games(once, games_)
    assert rows(again.drop("copies").collect()) == rows(once.drop("copies").collect())
    assert again.agg({"copies": "sum"}).head()[0] == 2 * once.agg({"copies": "sum"}).head()[0]
    assert rows(again.collect()) == rows(merge_games(games_, games_).collect())


def test_what_is_no_game_is_set_aside(spark, scratch):
    good = tiny_games(spark, TINY[:2]).select(encode_game(GAME_FIELDS)).collect()
    values = [good[0][0], good[0][0], good[1][0], b"oops", None, b"{}"]  # made-up bad messages
    messages = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    merge_feeds(tiny_games(spark), messages, f"{scratch}/games", f"{scratch}/quarantine")
    merged, aside = (spark.read.parquet(f"{scratch}/{t}") for t in ("games", "quarantine"))
    assert rows(aside.select("offset", "value").collect()) == rows([(3, b"oops"), (4, None), (5, b"{}"), (None, None)])
    assert merged.agg({"copies": "sum"}).head()[0] + aside.count() == len(TINY) + len(values)
    merge_feeds(tiny_games(spark, []), messages, f"{scratch}/games2", f"{scratch}/quarantine2", known=merged)
    later = spark.read.parquet(f"{scratch}/games2")
    assert later.count() == merged.count() and later.agg({"copies": "sum"}).head()[0] == merged.agg({"copies": "sum"}).head()[0] + 3
