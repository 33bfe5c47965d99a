"""The split-parallel folder reader gives the same games as the per-file reader."""

import os

import pandas as pd
import pytest

from pawnstorm.sources import archive, archive_folder
from tests.helpers import rows

ROOT_FOLDER = "file:/srv/chess/raw/"


def _write_folder(data_root, sf, target):
    files = pd.read_parquet(f"{data_root}/{sf}/archive_files.parquet")
    for path, content in zip(files.path, files.content):
        rel = path[len(ROOT_FOLDER):]
        dest = os.path.join(target, rel)
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        with open(dest, "wb") as fh:
            fh.write(content)
    return files


@pytest.mark.parametrize("split_bytes", ["3000", "65536"])
def test_folder_reader_matches_table_reader(spark, data_root, scratch, split_bytes):
    folder = os.path.join(scratch, "raw")
    _write_folder(data_root, "sf0.01", folder)
    table = spark.read.parquet(f"{data_root}/sf0.01/archive_files.parquet")
    expected = rows(archive.scan_archives(archive.listed_files(table, ROOT_FOLDER)).collect())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = rows(archive_folder.scan_pgn_folder(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_folder_ingest_matches_table_ingest(spark, data_root, scratch):
    from pawnstorm.plans import ingest_job
    from pawnstorm.sources.topics import TopicTransport

    folder = os.path.join(scratch, "raw")
    _write_folder(data_root, "sf0.01", folder)
    table = spark.read.parquet(f"{data_root}/sf0.01/archive_files.parquet")
    files = archive.listed_files(table, ROOT_FOLDER)
    by_table = ingest_job.ingest_archives(spark, files, TopicTransport("parquet", f"{scratch}/t1"), f"{scratch}/w1")
    by_folder = ingest_job.ingest_folder(spark, folder, TopicTransport("parquet", f"{scratch}/t2"), f"{scratch}/w2")
    assert rows(by_folder.games.collect()) == rows(by_table.games.collect())
    assert rows(by_folder.counts.collect()) == rows(by_table.counts.collect())
    sent = spark.read.parquet(f"{scratch}/t2").count()
    assert sent == by_table.games.count()
    ingest_job.folder_to_games(spark, folder, f"{scratch}/games")
    ingest_job.archives_to_games(files, f"{scratch}/games_from_table")
    assert rows(spark.read.parquet(f"{scratch}/games").collect()) == rows(
        spark.read.parquet(f"{scratch}/games_from_table").collect())


def test_read_listing_feeds_the_file_reader(spark, data_root, scratch):
    folder = os.path.join(scratch, "raw")
    _write_folder(data_root, "sf0.001", folder)
    listing = archive.listed_files(archive.read_listing(spark, folder), "file:" + folder)
    got = rows(archive.scan_archives(listing).collect())
    table = spark.read.parquet(f"{data_root}/sf0.001/archive_files.parquet")
    assert got == rows(archive.scan_archives(archive.listed_files(table, ROOT_FOLDER)).collect())


def test_files_are_read_whatever_their_names(spark, scratch):
    import zstandard

    folder = os.path.join(scratch, "names")
    os.makedirs(folder)
    game = b'[Event "A"]\n\n1. e4 e5 1-0\n\n'
    names = ["_lichess_a.pgn", "lichess[1].pgn", "lichess{a}.pgn", "plain.pgn.gz", "twic 100%.zst", "a+b c.pgn"]
    for name in names:
        with open(os.path.join(folder, name), "wb") as file:
            file.write(zstandard.compress(game * 2) if name.endswith("zst") else game * 2)
    got = archive_folder.scan_pgn_folder(spark, folder).select("file_name", "game_no", "moves").collect()
    assert sorted(map(tuple, got)) == sorted((name, n, "e4 e5") for name in names for n in (1, 2))
