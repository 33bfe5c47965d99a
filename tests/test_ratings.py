import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawnstorm.jobs import analysis as jobs
from pawnstorm.operators import ratings

SCHEMA = "game_type string, white string, black string, result string"
POINTS = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}


def solve(rows):
    """Ratings by bisecting one player's equation after the other until none changes."""
    met, score = defaultdict(list), defaultdict(float)
    for pool, white, black, result in rows:
        white, black = (n.strip(" ") if n else "" for n in (white, black))
        if pool is None or result not in POINTS or white == black or {white, black} & {"", "?"}:
            continue
        for me, other, points in ((white, black, POINTS[result]), (black, white, 1 - POINTS[result])):
            met[pool, me].append((pool, other))
            score[pool, me] += points
    rating = dict.fromkeys(met, 1500.0)
    for _ in range(3000):
        most = 0.0
        for me, others in met.items():
            against, low, high = np.array([rating[o] for o in others] + [1500.0] * 2), -5000.0, 8000.0
            while high - low > 1e-7:
                middle = (low + high) / 2
                if (1 / (1 + 10 ** ((against - middle) / 400))).sum() < score[me] + 1:
                    low = middle
                else:
                    high = middle
            most, rating[me] = max(most, abs(low - rating[me])), low
        if most < 1e-4:
            break
    return {me: (len(met[me]), score[me], rating[me]) for me in met}


def check(found, rows):
    wanted = solve(rows)
    assert {(r.game_type, r.player) for r in found} == set(wanted) and len(found) == len(wanted)
    for r in found:
        games, score, rating = wanted[r.game_type, r.player]
        assert (r.games, r.score) == (games, score)
        assert math.isclose(r.rating, rating, rel_tol=0.001)


# Made-up games: names with outer spaces, repeated rows, missing players and results, one pool whose player always wins.
GAMES = [("c", "ann", "bob ", "1-0"), ("c", " ann", "bob", "1-0"), ("c", "bob", "cid", "1/2-1/2"), ("c", "cid", "ann", "*"),
         ("c", "Ann", "ann", "0-1"), ("c", "ann", " ann", "1-0"), ("c", None, "bob", "1-0"), ("c", "?", "bob", "1-0"),
         ("c", "", "bob", "1-0"), (None, "ann", "bob", "1-0"), ("p", "ann", "bob", "0-1"), ("p", "eve", "fay", None)] + [("p", "top", "low", "1-0")] * 300


def test_equals_a_plain_solver(spark):
    check(ratings.player_ratings(spark.createDataFrame(GAMES, SCHEMA)).collect(), GAMES)


def test_one_player_in_many_games(spark):
    draw = np.random.default_rng(5)
    rows = [("c", f"p{a}", f"p{b}", str(r)) for a, b, r in zip(draw.integers(0, 40, 600), draw.integers(0, 40, 600), draw.choice(list(POINTS), 600))]
    rows += [("c", "bot", f"p{a}", str(r)) for a, r in zip(draw.integers(0, 40, 300), draw.choice(list(POINTS), 300, p=[.8, .1, .1]))]
    check(ratings.player_ratings(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


@pytest.mark.parametrize("rows", [[], [("c", "ann", "ann", "1-0")]])
def test_no_games(spark, rows):
    assert ratings.player_ratings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_equations_hold_over_the_whole_table(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = jobs.player_ratings(spark, tables_dir).toPandas()
    rating = {(r.game_type, r.player): r.rating for r in found.itertuples()}
    missing, slope = {(r.game_type, r.player): r.score + 1 for r in found.itertuples()}, {}
    for me, r in rating.items():
        p = 1 / (1 + 10 ** ((1500 - r) / 400))
        missing[me], slope[me] = missing[me] - 2 * p, 2 * p * (1 - p) * math.log(10) / 400
    pairs = ratings.pairings(spark.read.parquet(f"{tables_dir}/landed_games.parquet")).collect()
    for p in pairs:
        missing[p.game_type, p.player] -= p.games / (1 + 10 ** ((rating[p.game_type, p.opponent] - rating[p.game_type, p.player]) / 400))
    assert max(abs(missing[me]) / slope[me] / rating[me] for me in rating) < 0.001


def test_joins_by_player_move_no_rows(spark):
    tables = ratings._Tables(spark)
    a, b = (tables.save(spark.range(50).withColumn(c, F.col("id") * 2)) for c in "ab")
    plan = a.hint("merge").join(b, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    tables.close()


def test_players_whose_numbers_collide_stay_apart(spark, monkeypatch):
    number = ratings._player_id
    monkeypatch.setattr(ratings, "_player_id", lambda seed, name: number(seed, name) if seed else F.length(name).cast("long"))
    check(ratings.player_ratings(spark.createDataFrame(GAMES, SCHEMA)).collect(), GAMES)
