"""Property: the folder reader numbers games across any split size like the file reader."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pawnstorm.sources import archive, archive_folder
from tests.helpers import rows

# Made-up games: a few tags, then movetext of random length, some with a
# comment whose continuation line starts with '['.
GAME = st.builds(
    lambda n, moves, clock, blank: (
        f'[Event "G{n}"]\n[White "W{n}"]\n' + ("" if blank else "\n")
        + " ".join(f"{i + 1}. e4 e5" for i in range(moves))
        + (" { long think\n[%clk 0:01:00] }" if clock else "") + " *\n"
    ),
    st.integers(0, 10_000), st.integers(0, 120), st.booleans(), st.booleans(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=st.lists(GAME, min_size=0, max_size=25), split=st.integers(120, 4000),
       crlf=st.booleans(), bom=st.booleans(), lead=st.sampled_from(["", "\n", "\n\n  \n"]))
def test_any_split_size_gives_the_same_games(spark, games, split, crlf, bom, lead):
    text = lead + "\n".join(games)
    if crlf:
        text = text.replace("\n", "\r\n")
    data = ("\ufeff" if bom else "").encode() + text.encode()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "games.pgn"), "wb") as fh:
        fh.write(data)
    expected = rows(archive.scan_archives(
        spark.createDataFrame([("games.pgn", data)], "file_name string, content binary")).collect())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        got = rows(archive_folder.scan_pgn_folder(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
