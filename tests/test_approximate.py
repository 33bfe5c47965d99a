"""Approximate queries stay within their stated bounds of the exact answers."""

import math

import pandas as pd
import pytest

from pawnstorm.jobs import games


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimate_within_five_percent(spark, data_root, sf):
    exact = {r.game_type: (r.total_games, r.unique_ecos) for r in games.comparison_metrics(spark, f"{data_root}/{sf}").collect()}
    for r in games.approx_unique_ecos(spark, f"{data_root}/{sf}").collect():
        total, unique = exact[r.game_type]
        assert r.total_games == total
        assert abs(r.unique_ecos_estimate - unique) <= 0.05 * unique


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, sf):
    landed = pd.read_parquet(f"{data_root}/{sf}/landed_games.parquet").dropna(subset=["game_type", "num_moves"])
    for r in games.length_quantiles(spark, f"{data_root}/{sf}").collect():
        values = sorted(landed.loc[landed.game_type == r.game_type, "num_moves"].astype(int))
        n = len(values)
        assert r.games == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
