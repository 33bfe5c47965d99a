"""Round trip: games written out as PGN files and parsed back give the same fields."""

import pandas as pd
import zstandard

from pawnstorm.sources import archive

TAGS = [("event", "Event"), ("white", "White"), ("black", "Black"), ("result", "Result"), ("eco", "ECO"),
        ("opening", "Opening"), ("time_control", "TimeControl"), ("date", "Date")]
DEFAULTS = {"result": "*", "date": "????.??.??"}
# Annotations inserted between moves; none of them may change the mainline.
NOISE = ["{ [%clk 0:01:00] }", "$1", "(3... Qh4 (3... d5) 4. Nf3)", "{ note; (aside) }", "!?"]


def _escape(v):
    return v.replace("\\", "\\\\").replace('"', '\\"')


def _pgn(i, g):
    lines = []
    for col, tag in TAGS:
        v = g[col]
        if v != DEFAULTS.get(col, "?"):
            lines.append(f'[{tag} "{_escape(v)}"]')
    moves = g["moves"].split()
    out = []
    for k, m in enumerate(moves):
        if k % 2 == 0:
            out.append(f"{k // 2 + 1}.")
        out.append(m)
        if (i + k) % 7 == 0:
            out.append(NOISE[(i + k) % len(NOISE)])
    body = " ".join(out + [g["result"]])
    return "\n".join(lines) + "\n\n" + body + "\n"


def test_landed_games_round_trip(spark, data_root):
    games = pd.read_parquet(f"{data_root}/sf0.001/landed_games.parquet")
    cols = [c for c, _ in TAGS] + ["moves"]
    games = games.dropna(subset=cols)
    games = games[games["result"].isin(["1-0", "0-1", "1/2-1/2", "*"])]
    games = games[~games[cols].apply(lambda r: any("\n" in v or "\r" in v for v in r), axis=1)]
    games = games[~games["moves"].str.contains(r"[{}()\[\];$%]|^\d|\s\d", regex=True)]
    records = [g for _, g in games.iterrows()]
    assert len(records) > 500
    texts = [_pgn(i, g) for i, g in enumerate(records)]
    groups = [texts[i::4] for i in range(4)]
    z = zstandard.ZstdCompressor()
    files = [
        ("plain.pgn", "\n".join(groups[0]).encode()),
        ("crlf.pgn", ("\ufeff" + "\n".join(groups[1])).replace("\n", "\r\n").encode()),
        ("packed.pgn", z.compress("\n".join(groups[2]).encode())),
        ("frames.zst", b"".join(z.compress(t.encode()) for t in groups[3])),
    ]
    df = spark.createDataFrame(files, "file_name string, content binary")
    got = {(r.file_name, r.game_no): r for r in archive.scan_archives(df).collect()}
    assert len(got) == len(records)
    order = {"plain.pgn": 0, "crlf.pgn": 1, "packed.pgn": 2, "frames.zst": 3}
    for (name, no), r in got.items():
        g = records[(no - 1) * 4 + order[name]]
        for col, _ in TAGS:
            assert getattr(r, col) == g[col], (name, no, col)
        assert r.moves == " ".join(g["moves"].split())
        assert r.num_moves == len(g["moves"].split())
