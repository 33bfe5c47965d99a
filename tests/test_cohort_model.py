"""Cohorts of games in files whose names tell none."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pawnstorm.jobs import archives
from pawnstorm.operators import cohort_model


@pytest.fixture(scope="module")
def games(spark, data_root):
    """Traits of all games of sf0.01 with their file's source and cohort."""
    tables_dir = f"{data_root}/sf0.01"
    routed = archives.route_games(spark, tables_dir)
    return routed.select("file_name", "source", "game_type", cohort_model.game_traits().alias("traits")).cache()


@pytest.mark.parametrize("source", ["chesscom", "lichess", "twic", "pgnmentor"])
def test_renamed_source_keeps_its_cohort(games, source):
    """No game of the source is learned from, as if all its files were renamed."""
    model = cohort_model.fit_cohort_model(games.filter(games.source != source))
    left_out = games.filter(games.source == source).select("traits", games.game_type.alias("former"))
    right = model.score(left_out).filter("game_type = former").count()
    assert right >= 0.9 * left_out.count()
    assert model.correct > 0.95 and model.tested > 20


def test_one_cohort_and_no_games(games):
    for cohort, p in (("casual", 0.0), ("professional", 1.0), ("none", 0.5)):
        found = cohort_model.fit_cohort_model(games.filter(games.game_type == cohort)).score(games.limit(3)).collect()
        assert {(r.p_professional, r.game_type) for r in found} == {(p, "professional" if p else "casual")}


def test_every_unrouted_game_gets_a_label(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = archives.label_unrouted_games(spark, tables_dir)
    assert found.columns == ["file_name", "game_no", "p_professional", "game_type"]
    routes = {r.file_name: r.topic for r in archives.classify_source(spark, tables_dir).collect()}
    wanted = [(r.file_name, r.game_no) for r in archives.pgn_scan(spark, tables_dir).collect() if routes[r.file_name] is None]
    assert sorted((r.file_name, r.game_no) for r in found.collect()) == sorted(wanted)


def test_session_that_has_observed_metrics(spark, games):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = cohort_model.fit_cohort_model(games).score(games.drop("source"))
    assert scored.groupBy("game_type").count().count() == 2
