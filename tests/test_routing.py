"""File name routing, listing and per-file counts."""

import pandas as pd

from pawnstorm.jobs import archives
from pawnstorm.functions.routing import classify_source
from pawnstorm.sources import archive


def test_file_names(spark):
    names = ["LICHESS_db.pgn.zst", "lichess_vs_chesscom.pgn", "twic_lichess.pgn", "mentor_twic.txt",
             "pgnmento1.pgn", "tormentor.pgn", "chess.com.pgn", "games.pgn"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [tuple(r) for r in df.select("file_name", classify_source("file_name").alias("r"))
           .select("file_name", "r.source", "r.game_type", "r.topic").collect()]
    assert got == [
        ("LICHESS_db.pgn.zst", "lichess", "casual", "chess.games.casual"),
        ("lichess_vs_chesscom.pgn", "chesscom", "casual", "chess.games.casual"),
        ("twic_lichess.pgn", "lichess", "casual", "chess.games.casual"),
        ("mentor_twic.txt", "twic", "professional", "chess.games.professional"),
        ("pgnmento1.pgn", "pgnmentor", "professional", "chess.games.professional"),
        ("tormentor.pgn", "pgnmentor", "professional", "chess.games.professional"),
        ("chess.com.pgn", "unknown", "unknown", None),
        ("games.pgn", "unknown", "unknown", None),
    ]


def test_listing_leaves_out_dot_files_and_subfolders(spark):
    rows = [("file:/a/raw/x.pgn", "x.pgn"), ("file:/a/raw/.hidden.pgn", ".hidden.pgn"),
            ("file:/a/raw/old/lichess.pgn", "lichess.pgn"), ("file:/a/raw/_under.pgn", "_under.pgn"),
            ("file:/a/rawer/y.pgn", "y.pgn")]
    df = spark.createDataFrame(rows, "path string, file_name string")
    got = sorted(r.file_name for r in archive.listed_files(df, "file:/a/raw").collect())
    assert got == ["_under.pgn", "x.pgn"]


def test_ingest_counts_match_scan(spark, data_root):
    sf = f"{data_root}/sf0.01"
    counts = {r.file_name: (r.topic, r.games, r.total_games) for r in archives.ingest_counts(spark, sf).collect()}
    routed = archives.route_games(spark, sf).groupBy("file_name").count().collect()
    per_file = {r.file_name: r["count"] for r in routed}
    total = sum(per_file.values())
    files = pd.read_parquet(f"{sf}/archive_files.parquet")
    assert counts["twic_empty_11_p000.pgn"][1:] == (0, total)
    for name, (topic, games, tot) in counts.items():
        assert games == per_file.get(name, 0) and tot == total and topic is not None
    assert "games_14_p000.pgn" not in counts and ".lichess_partial_12_p000.pgn" not in counts
    assert set(files.file_name) >= set(counts)


def test_ingest_job_publishes_every_routed_game(spark, data_root):
    sf = f"{data_root}/sf0.01"
    published = archives.topic_publish(spark, sf)
    assert published.count() == archives.route_games(spark, sf).count()
    assert published.filter("key is not null").count() == 0
    ingested = archives.ingest_archives(spark, sf)
    assert ingested.count() == archives.route_games(spark, sf).count()
    assert archives.archives_to_games(spark, sf).count() == ingested.count()
