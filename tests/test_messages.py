"""Message encoding and decoding, against a brute-force decoder in Python."""

import json

import pandas as pd
import pytest

from pawnstorm.jobs import archives, games, topics
from pawnstorm.functions.messages import decode_game
from pawnstorm.schemas import GAME_FIELDS
from tests.helpers import rows


class NumberText(str):
    """JSON text of a number with a fraction or an exponent."""


def _brute_decode(value):
    if value is None:
        return [None] * 12
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_float=NumberText)
    except (UnicodeDecodeError, ValueError):
        return [None] * 12
    if not isinstance(obj, dict):
        return [None] * 12
    out = []
    for f in GAME_FIELDS:
        v = obj.get(f)
        if f == "num_moves":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out.append(v if ok else None)
        elif v is None or isinstance(v, str):  # a number's text included
            out.append(v)
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_root, sf):
    msgs = pd.read_parquet(f"{data_root}/{sf}/game_messages.parquet")
    expected = rows([t, p, o, *_brute_decode(v)] for t, p, o, v in
                    zip(msgs.topic, msgs.partition, msgs.offset, msgs.value))
    got = topics.json_decode(spark, f"{data_root}/{sf}")
    assert got.columns == ["topic", "partition", "offset"] + GAME_FIELDS
    assert rows(got.collect()) == expected


def test_decode_cases(spark):
    # Made-up message bodies: well formed, mistyped, malformed and empty.
    values = [b'{"eco":"A","num_moves":3,"white_elo":"1"}', b'{"eco":"A","num_moves":"3"}',
              b'{"eco":7,"num_moves":1.5}', b"oops", b"{}", None, b'{"eco":"A"} tail',
              b'{"eco":"x\\u00e9\xff"}', b'{"eco":"A","num_moves":35.0}', b'[{"eco":"A"}]']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [(r.g.eco if r.g else None, r.g.num_moves if r.g else None)
           for r in df.select(decode_game("value").alias("g")).collect()]
    assert got == [("A", 3), ("A", None), ("7", None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), ("A", None), (None, None)]


def test_encode_round_trip(spark, data_root):
    sf = f"{data_root}/sf0.01"
    routed = {(r.topic, r.event, r.white, r.moves, r.num_moves) for r in archives.route_games(spark, sf).collect()}
    enc = archives.json_encode(spark, sf).collect()
    assert len(enc) == archives.route_games(spark, sf).count()
    for r in enc:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"event", "white", "black", "result", "eco", "opening", "time_control", "date",
                            "white_elo", "black_elo", "termination", "moves", "num_moves", "source", "game_type"}
        assert isinstance(obj["num_moves"], int)
        assert (r.topic, obj["event"], obj["white"], obj["moves"], obj["num_moves"]) in routed
        assert r.topic == ("chess.games.casual" if obj["game_type"] == "casual" else "chess.games.professional")


def test_union_feeds_keeps_every_row(spark, data_root):
    sf = f"{data_root}/sf0.01"
    n = topics.union_feeds(spark, sf).count()
    assert n == games.games_scan(spark, sf).count() + topics.json_decode(spark, sf).count()
    assert topics.union_feeds(spark, sf).columns == GAME_FIELDS


def test_numbers_in_text_fields_keep_their_text(spark):
    # Made-up bodies: numbers as text fields, and the same characters inside a string.
    values = [b'{"eco":1.50,"event":1e2}', b'{"eco" : -0 ,"event":12345678901234567890.10}', b'{"eco":"\\"event\\": 1.50","event":0E+5}',
              b'{"eco":01.5}', b'{"eco":1.5.0}', b'{"eco":[1.50],"event":7}']
    got = [(r.g.eco, r.g.event) if r.g else None for r in
           spark.createDataFrame([(v,) for v in values], "value binary").select(decode_game("value").alias("g")).collect()]
    assert got[:3] == [("1.50", "1e2"), ("-0", "12345678901234567890.10"), ('"event": 1.50', "0E+5")]
    assert all(g is None or g == (None, None) for g in got[3:5])
    assert got[5][1] == "7"
