"""Batch aggregates and report tables on a nine-game table with NULLs and ties."""

from pyspark.sql import functions as F

from pawnstorm.functions.features import family_name, game_phase, opening_family
from pawnstorm.operators import aggregates, profile, report
from tests.helpers import rows
from tests.tiny import LABELS, TINY, tiny_games


def test_labels(spark):
    g = tiny_games(spark)
    got = [(r.f, r.p) for r in g.select(opening_family("eco").alias("f"), game_phase("num_moves").alias("p")).collect()]
    assert got == LABELS
    df = spark.createDataFrame([("",), ("b20",), (None,)], "eco string")
    got = [tuple(r) for r in df.select(opening_family("eco").alias("f")).select("f", family_name("f")).collect()]
    assert got == [("Unknown", "Unknown"), ("b", "Unknown"), ("Unknown", "Unknown")]
    neg = spark.createDataFrame([(-1,)], "n int").select(game_phase("n")).first()[0]
    assert neg == "Opening"


def test_batch_aggregates(spark):
    g = tiny_games(spark)
    assert aggregates.total_games(g).first()[0] == 9
    assert rows(aggregates.comparison_metrics(g).collect()) == rows(
        [("casual", 5, 17.25, 3), ("professional", 3, 80.0, 2), (None, 1, None, 0)])
    ranked = aggregates.openings_ranked(aggregates.opening_stats(g)).collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(r.game_type, r.eco, r["count"]) for r in ranked[:2]] == [("casual", "B20", 2), ("professional", "D37", 2)]
    assert (ranked[-1].game_type, ranked[-1].eco) == (None, None)
    assert aggregates.game_lengths(g).count() == 9


def test_report_tables(spark):
    t = report.report_tables(tiny_games(spark))
    assert rows(t["report_comparison"].collect()) == rows([("casual", 4, 17.25, 3), ("professional", 3, 80.0, 2)])
    assert rows(t["family_counts"].collect()) == rows([
        ("casual", "B: Semi-Open Games", 2), ("casual", "C: Open Games", 1), ("casual", "Unknown", 1),
        ("professional", "D: Closed Games", 2), ("professional", "E: Indian Defenses", 1)])
    hist = rows(t["length_histogram"].collect())
    assert hist == rows([("casual", 0, 3, 1), ("casual", 12, 15, 1), ("casual", 15, 18, 1), ("casual", 39, 42, 1),
                         ("professional", 39, 42, 1), ("professional", 78, 81, 1), ("professional", 120, 123, 1)])
    assert rows(t["cohort_kpis"].collect()) == [(7, 80.0, 62.75, 2, -1)]
    assert rows((r.game_type, r.percentage) for r in t["endgame_rate"].collect()) == rows(
        [("casual", 20.0), ("professional", 66.7)])
    top2 = report.top_openings(t["report_openings"], k=2).collect()
    assert rows((r.game_type, r.eco) for r in top2) == rows(
        [("casual", "B20"), ("casual", "?"), ("professional", "D37"), ("professional", "E60")])


def test_weighted_report_equals_row_report(spark):
    g = tiny_games(spark, TINY + TINY[:4])
    direct = report.report_tables(g)
    keyed = report.report_tables(report.keyed_counts(g), weight="weight")
    for name in direct:
        assert rows(direct[name].collect()) == rows(keyed[name].collect()), name


def test_share_rounding(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "b", 15), ("y", "a", 17), ("y", "b", 1983)],
                               "game_type string, game_phase string, count long")
    got = {(r.game_type, r.game_phase): r.percentage for r in report.phase_share(df).collect()}
    assert got[("x", "a")] == 6.2 and got[("y", "a")] == 0.8


def test_profile(spark):
    g = tiny_games(spark)
    prof = {r.column_name: tuple(r)[1:] for r in profile.column_profile(g, ["opening", "eco", "termination"]).collect()}
    assert prof == {"opening": (True, 2, 5), "eco": (True, 2, 5), "termination": (False, None, None)}
    cc = [tuple(r) for r in profile.cohort_counts(g).collect()]
    assert sorted(cc) == [(1, "casual", 5), (2, "professional", 3)]
    tv = {(r.column_name, r.position): (r.value, r["count"]) for r in profile.top_values(g, ["eco"], 2).collect()}
    assert tv == {("eco", 1): ("B20", 2), ("eco", 2): ("D37", 2)}
    assert profile.preview(g, 3).count() == 3
    est = {r.game_type: r.unique_ecos_estimate for r in profile.approx_unique_ecos(g).collect()}
    assert est == {"casual": 3, "professional": 2, None: 0}
    q = {r.game_type: (r.games, r.p50, r.p90) for r in profile.length_quantiles(g).collect()}
    assert q["professional"] == (3, 80, 121) and q["casual"][0] == 4


def test_cohort_slice_matches_exactly(spark):
    g = tiny_games(spark).withColumn("game_type", F.when(F.col("num_moves") == 121, "professional ").otherwise(F.col("game_type")))
    assert report.cohort_slice(g, "professional").count() == 2
