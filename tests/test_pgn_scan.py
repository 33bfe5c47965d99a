"""The Spark PGN parser against a character-level reader, on the archive tables."""

import os

import pandas as pd
import pytest

from pawnstorm.jobs import archives
from tests import pgn_slow_reader

FOLDERS = ["sf0.01", "odd"]
ROOT_FOLDER = "file:/srv/chess/raw/"


def _listed(data_root, sf):
    files = pd.read_parquet(f"{data_root}/{sf}/archive_files.parquet")
    keep = (files.path == ROOT_FOLDER + files.file_name) & ~files.file_name.str.startswith(".")
    return files[keep]


def _by_key(rs):
    return {(r["file_name"], r["game_no"]): r for r in rs}


@pytest.mark.parametrize("sf", FOLDERS)
def test_scan_matches_character_reader(spark, data_root, sf):
    if not os.path.exists(f"{data_root}/{sf}/archive_files.parquet"):
        pytest.skip(f"no {sf} tables")
    files = _listed(data_root, sf)
    expected = _by_key(pgn_slow_reader.scan(zip(files.file_name, files.content)))
    got = _by_key(r.asDict() for r in archives.pgn_scan(spark, f"{data_root}/{sf}").collect())
    assert set(got) == set(expected)
    diff = [k for k in expected if expected[k] != got[k]]
    assert diff == []


def test_scan_subsets(spark, data_root):
    sf = f"{data_root}/sf0.01"
    files = _listed(data_root, "sf0.01")
    zstd = files[files.content.map(lambda b: b[:4] == pgn_slow_reader.MAGIC)]
    expected = _by_key(pgn_slow_reader.scan(zip(zstd.file_name, zstd.content)))
    got = _by_key(r.asDict() for r in archives.pgn_scan_zstd(spark, sf).collect())
    assert got == expected
    names = {r.file_name for r in archives.pgn_scan_zstd(spark, sf).select("file_name").distinct().collect()}
    assert "twic_bundle_08_p000.zst" not in names
    assert "lichess_archive_07_p000.pgn" in names
    tolerant = {r.file_name for r in archives.pgn_scan_tolerant(spark, sf).select("file_name").distinct().collect()}
    assert "twic1403_p000.pgn" in tolerant
    assert "ChessCom_export_03_p000.pgn" not in tolerant


def test_headers_mainline_and_summary_agree_with_scan(spark, data_root):
    sf = f"{data_root}/sf0.01"
    scan = {(r.file_name, r.game_no): r for r in archives.pgn_scan(spark, sf).collect()}
    for r in archives.pgn_mainline(spark, sf).collect():
        s = scan[(r.file_name, r.game_no)]
        assert " ".join(r.moves) == s.moves and len(r.moves) == s.num_moves
    for r in archives.move_summary(spark, sf).collect():
        s = scan[(r.file_name, r.game_no)]
        assert (r.moves, r.num_moves) == (s.moves, s.num_moves)
    hdr = archives.pgn_headers(spark, sf)
    assert hdr.columns[2:] == ["event", "white", "black", "result", "eco", "opening", "time_control",
                               "date", "white_elo", "black_elo", "termination"]
    assert hdr.count() == len(scan)
