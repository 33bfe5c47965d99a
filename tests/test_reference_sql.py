"""Every query with reference SQL returns the same rows and columns as DuckDB.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import os

import duckdb
import pytest

from pawnstorm.jobs import analysis, games
from tests.helpers import rows

JOBS = {name: (jobs, sql) for jobs in (games, analysis) for name, sql in jobs.REFERENCE_SQL.items()}
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sf in FOLDERS:
        if not os.path.exists(f"{data_root}/{sf}/landed_games.parquet"):
            continue
        con = duckdb.connect()
        for t in ["landed_games", "game_messages"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{sf}/{t}.parquet')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, duck, sf, name):
    if sf not in duck:
        pytest.skip(f"no {sf} tables")
    jobs, sql = JOBS[name]
    df = getattr(jobs, name)(spark, f"{data_root}/{sf}")
    cur = duck[sf].execute(sql)
    expected = rows(cur.fetchall())
    cols = [d[0] for d in cur.description]
    assert df.columns == cols
    assert rows(df.collect()) == expected
