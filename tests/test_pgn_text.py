"""Hand-written PGN texts: annotations, defaults, encodings and damaged files."""

import random
import string

import zstandard
from pyspark.sql import functions as F

from pawnstorm.sources import archive
from pawnstorm.sources.game_stream import file_condition
from tests import pgn_slow_reader

# An annotated game, a bare one and an unplayed one, written for this test.
TEXT = """[Event "Annotated"]
[Date "2024.01.05"]
[White "Alpha"]
[Black "Beta"]
[Result "1/2-1/2"]
[EventDate "2024.01.01"]
[ECO "B51"]
[WhiteElo "2410"]

1. e4 { [%clk 0:03:00] (a4 } 1... c5 $1 2. Nf3!? (2. c3 d5 (2... Nf6 3. e5) 3. exd5) 2... d6 ; d4 next {
3. Bb5+ 1/2-1/2

[Event "Bare"]

1.e4 e5 2.Nf3 Nc6 3.Bc4 Bc5 4.0-0 1-0

[Event "Unplayed"]
[Result "*"]

*
"""

EXPECTED = [
    ("Annotated", "Alpha", "B51", "2024.01.05", "1/2-1/2", "e4 c5 Nf3 d6 Bb5+", 5),
    ("Bare", "?", "?", "????.??.??", "1-0", "e4 e5 Nf3 Nc6 Bc4 Bc5 O-O", 7),
    ("Unplayed", "?", "?", "????.??.??", "*", "", 0),
]


def _scan(spark, files):
    df = spark.createDataFrame(files, "file_name string, content binary")
    out = archive.scan_archives(df)
    return [
        (r.file_name, r.game_no, r.event, r.white, r.eco, r.date, r.result, r.moves, r.num_moves)
        for r in out.orderBy("file_name", "game_no").collect()
    ]


def _expect(name, offset=0, games=EXPECTED):
    return [(name, i + 1 + offset, *g) for i, g in enumerate(games)]


def test_plain_text(spark):
    assert _scan(spark, [("a.pgn", TEXT.encode())]) == _expect("a.pgn")


def test_crlf_and_byte_order_mark(spark):
    data = "\ufeff".encode() + TEXT.replace("\n", "\r\n").encode()
    assert _scan(spark, [("b.pgn", data)]) == _expect("b.pgn")


def test_zstd_by_content_whatever_the_name(spark):
    packed = zstandard.ZstdCompressor().compress(TEXT.encode())
    files = [("c.zst", packed), ("d.pgn", packed), ("e.zstd", packed), ("f.zst", TEXT.encode())]
    got = _scan(spark, files)
    assert got == _expect("c.zst") + _expect("d.pgn") + _expect("e.zstd") + _expect("f.zst")


def test_two_frames_in_one_file(spark):
    c = zstandard.ZstdCompressor()
    data = c.compress(TEXT.encode()) + c.compress(TEXT.encode())
    got = _scan(spark, [("g.pgn.zst", data)])
    assert got == _expect("g.pgn.zst") + _expect("g.pgn.zst", 3)


def test_invalid_byte_becomes_replacement_character(spark):
    data = TEXT.encode().replace(b"Alpha", b"Al\xe9ha")
    got = _scan(spark, [("h.pgn", data)])
    assert got[0][3] == "Al�ha"
    assert got[1:] == _expect("h.pgn")[1:]


def test_cut_stream_keeps_games_before_the_cut(spark):
    rng = random.Random(7)
    # Made-up games with random player names, so the stream compresses poorly.
    games = [(f"Game {i}", "".join(rng.choices(string.ascii_letters, k=60))) for i in range(4000)]
    big = "".join(f'[Event "{e}"]\n[White "{w}"]\n\n1. e4 e5 2. Nf3 *\n\n' for e, w in games)
    packed = zstandard.ZstdCompressor().compress(big.encode())
    cut = packed[: len(packed) // 2]
    df = spark.createDataFrame([("cut.pgn.zst", cut), ("good.pgn", TEXT.encode())], "file_name string, content binary")
    flags = dict(df.select("file_name", file_condition("content")["complete"]).collect())
    assert flags == {"cut.pgn.zst": False, "good.pgn": True}
    out = archive.scan_archives(df)
    cut_rows = out.filter(F.col("file_name") == "cut.pgn.zst").orderBy("game_no").collect()
    assert 0 < len(cut_rows) < len(games)
    assert [r.game_no for r in cut_rows] == list(range(1, len(cut_rows) + 1))
    assert [(r.event, r.white) for r in cut_rows[:-1]] == games[: len(cut_rows) - 1]
    assert out.filter(F.col("file_name") == "good.pgn").count() == 3


def test_empty_file_gives_no_games(spark):
    assert _scan(spark, [("empty.pgn", b""), ("blank.pgn", b"\n\n  \n")]) == []


def test_repeated_tag_last_wins_and_escapes(spark):
    # A made-up game with a repeated ECO tag, escaped quotes and spaces kept.
    text = '[Site "X"]\n[ECO "A00"]\n[ECO "B12"]\n[Event " Cup \\"K\\" "]\n\n1. 0-0-0 e5?! 2. e8=Q# 0-1\n'
    got = _scan(spark, [("t.pgn", text.encode())])
    assert got == [("t.pgn", 1, ' Cup "K" ', "?", "B12", "????.??.??", "0-1", "O-O-O e5 e8=Q#", 3)]


def test_comments_and_variations_never_change_the_mainline(spark):
    plain = '[Event "E"]\n\n1. d4 d5 2. c4 e6 3. Nc3 Nf6 *\n'
    noisy = ('[Event "E"]\n\n1. d4 {a (b} d5 (1... Nf6 (1... e6 2. c4) 2. c4) 2. c4 $14 ; x { y\n'
             '2... e6!? (2... c6 {deep (((}) 3. Nc3\n% an escaped line 4. Qa4\n3... Nf6 *\n')
    got = _scan(spark, [("p.pgn", plain.encode()), ("q.pgn", noisy.encode())])
    assert got[0][7] == got[1][7] == "d4 d5 c4 e6 Nc3 Nf6"
    assert got[0][8] == got[1][8] == 6


def test_braces_inside_comments(spark):
    """Made-up comments that hold braces and tag lines change neither the games nor their moves."""
    head, text = '[Event "{ x"]\n[Site "; {"]\n\n', "1. e4 {} e5 {} 1-0 {}\n\n"
    fillings = [["", "", ""], ["{ a { b\n[Diagram \"x\"]\nc }", "", ""], ["; see {\n", "; and { [\n", "{ } }"], ["{\n\n[Event \"y\"]\n}", "{;}", "{ %{ }"],
                ["\n% { \n", "{ [%clk\n[%eval 1] }", ""]]
    whole = "".join(head + text.replace("{}", "%s") % tuple(f) for f in fillings)
    whole = whole.replace("{ } }", "{ }")  # a '}' outside a comment is no move of this game
    got = [(r.event, r.moves) for r in archive.scan_archives(
        spark.createDataFrame([("a.pgn", whole.encode())], "file_name string, content binary")).orderBy("game_no").collect()]
    assert got == [("{ x", "e4 e5")] * len(fillings)
    assert [g["moves"] for g in pgn_slow_reader.scan([("a.pgn", whole.encode())])] == ["e4 e5"] * len(fillings)


def test_brace_in_line_comment_does_not_join_games(spark):
    whole = '[Event "a"]\n\n1. e4 ; see {\n*\n\n[Event "b"]\n\n1. d4 } d5 *\n'
    got = archive.scan_archives(spark.createDataFrame([("a.pgn", whole.encode())], "file_name string, content binary")).collect()
    assert sorted(r.event for r in got) == ["a", "b"]
