"""Odd archive text and message bodies, all made up for these tests."""

import pytest
from pyspark.sql import functions as F

from pawnstorm.functions.messages import decode_game
from pawnstorm.sources import archive

GAME = '[Event "A"]\n[White "w"]\n\n1. e4 e5 1-0\n'


def games(spark, text):
    files = spark.createDataFrame([("a.pgn", bytearray(text.encode()))], "file_name string, content binary")
    return sorted(archive.scan_archives(files).select("game_no", "event", "moves", "num_moves").collect())


@pytest.mark.parametrize("text, expected", [
    (GAME + "\n" * 20_000 + GAME, [(1, "A", "e4 e5", 2), (2, "A", "e4 e5", 2)]),
    ('[X "y"]\n' * 20_000 + GAME, [(1, "A", "e4 e5", 2)]),
    (GAME.replace('"A"]', '"A"]' + " " * 70), [(1, "A", "e4 e5", 2)]),
    (GAME.replace('"A"', '"A\u0085B"'), [(1, "A\u0085B", "e4 e5", 2)]),
    (GAME.replace("1. e4 e5", "1. e4 1. ... e5 2 Nf3"), [(1, "A", "e4 e5 Nf3", 3)]),
    (GAME.replace("e5", '{ see\n[Diagram "x"]\nhere } e5') + "\n" + GAME, [(1, "A", "e4 e5", 2), (2, "A", "e4 e5", 2)]),
    (GAME.replace("e5", "{ never closed") + "\n" + GAME.replace("e5", "{ closed } e5"), [(1, "A", "e4", 1), (2, "A", "e4 e5", 2)]),
    ('[Site "{"]\n' + GAME.replace('"w"', '"}"').replace("e5", '{ a\n\n[B "c"] } e5'), [(1, "A", "e4 e5", 2)]),
])
def test_odd_games_are_read_whole(spark, text, expected):
    assert [tuple(r) for r in games(spark, text)] == expected


def test_archives_are_scanned_once(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.001/archive_files.parquet")
    plan = archive.scan_archives(archive.damaged_files(files))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == plan.count("MapInArrow") == 1


@pytest.mark.parametrize("body", [
    '{"eco":"A"} {"eco":"B"}', '{"eco":"A"}}', "{'eco':'A'}", '{"eco":"A","x":NaN}', '{"eco":"A"}] [{"eco":"B"}',
    '{"eco":"A"},{"eco":"B"}] [{"eco":"C"}',
])
def test_text_that_is_not_one_object_gives_nulls(spark, body):
    df = spark.createDataFrame([(bytearray(body.encode()),)], "value binary")
    assert df.select(F.coalesce(decode_game("value")["eco"], F.lit("none"))).head()[0] == "none"
