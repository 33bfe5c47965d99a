import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pawnstorm.llm import packing

# Made-up texts: special tokens as text, odd spaces, accents as marks of their own, no text, long texts.
TEXTS = ["The king's rook", "a\x1cb c D", "<|endoftext|> x<|startoftext|>y", "é ́e", None, "", " \n", "ΣΑΣ Σ İ",
         "knight 42 " * 700, "the the " * 1024, "The king's rook"]


def packed(rows):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    return len(places)


def test_pieces_equal_the_whole_texts_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, packing.tokenizer_file())).collect()
    packed(rows)
    encoder = Tokenizer.from_str(packing.tokenizer_file())
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(bytes(p.ids) for p in pieces) == struct.pack(f"<{len(ids)}I", *ids)
        assert [(p.piece, p.start) for p in pieces] == [(k, k * 2048) for k in range(len(pieces))]
        assert all(p.length == 2048 for p in pieces[:-1])


def test_whole_table_is_packed_tightly(spark, data_root):
    rows = packing.packed_documents(spark, f"{data_root}/sf0.01").collect()
    assert packed(rows) <= -(-sum(r.length for r in rows) // packing.SEQUENCE_TOKENS) + 2
    encoder = Tokenizer.from_str(packing.tokenizer_file())
    docs = dict(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows[::25]:
        ids = [*encoder.encode(docs[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start:r.start + 2048]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    counts = np.append(0, draw.integers(0, [3, 40, 1000, 2][seed], 64) * (draw.random(64) < [1, .5, .2, .1][seed]))
    groups = packing.plan_sequences(counts, 64)
    held = Counter()
    for lengths, times in groups:
        assert sum(length * copies for length, copies in lengths) <= 64
        held.update({length: copies * times for length, copies in lengths})
    assert held == Counter({i: int(n) for i, n in enumerate(counts) if n})


def test_odd_lengths_and_clashing_columns(spark):
    rows = spark.createDataFrame([(5, 1, 2), (None, 3, 4), (0, 5, 6), (9, 7, 8), (5, 1, 2)], "length int, offset int, row int")
    found = packing.pack(rows, 8).collect()
    assert sorted((r.length or 0, r.row, r.offset) for r in found) == [(0, 4, None), (0, 6, None), (5, 2, 0), (5, 2, 0), (9, 8, None)]
    assert packing.pack(rows.limit(0), 8).collect() == []
