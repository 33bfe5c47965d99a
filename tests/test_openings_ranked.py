"""Places of openings, with codes made up for the test: free text, ties and NULLs."""

import random

from pawnstorm.operators.aggregates import openings_ranked


def test_places_follow_count_cohort_and_code(spark):
    rng = random.Random(2)
    codes = [None, "", "?", "b20", "B20", "B20 ", "é", *("".join(rng.choices("AB0 é", k=rng.randint(1, 6))) for _ in range(300))]
    rows = [(cohort, code, "x", rng.randint(1, 3), 1.0) for cohort in ("casual", "professional", None) for code in dict.fromkeys(codes)]
    stats = spark.createDataFrame(rows, "game_type string, eco string, opening_family string, count long, avg_moves double")
    ordered = sorted(rows, key=lambda r: (-r[3], r[0] is None, r[0] or "", r[1] is None, r[1] or ""))
    got = openings_ranked(stats)
    assert dict(got.dtypes)["position"] == "bigint"
    assert [tuple(r) for r in got.orderBy("position").collect()] == [(i + 1, *r) for i, r in enumerate(ordered)]
    assert openings_ranked(stats.limit(0)).count() == 0
