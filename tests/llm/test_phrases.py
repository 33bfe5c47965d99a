import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pawnstorm.llm import phrases

SCHEMA = "doc_id long, text string, lang string"
# Made-up texts: repeated phrases, mixed case, odd separators, no text and no language.
DOCS = [(i, t, lang) for i, (t, lang) in enumerate([
    ("The old king moves. The old king, moves!", "en"), ("the old king moves\tagain;THE OLD KING moves", "en"),
    ("a a a a a a\nb b", "en"), ("été été été: Été", "fr"), ("the old\x0bking the\x1cold king", None), ("the old king", None),
    (None, "en"), ("", "fr"), ("...", None), ("x " * 50, "de"), ("the old king moves", "en")])]


def brute_force(rows, top, least):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    found, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(zip(*(words[i:] for i in range(k))))
    for lang, count in found.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in kept.items():
            longer = [b for q, b in kept.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("range_bytes", [1 << 20, 60])  # one range, and edges inside phrases
def test_equals_brute_force(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    docs = spark.createDataFrame(DOCS * 3, SCHEMA)
    assert sorted(map(tuple, phrases.collocations(docs, 5, 3).collect())) == brute_force(DOCS * 3, 5, 3)


def test_whole_table_equals_brute_force(spark, data_root):
    found = phrases.document_collocations(spark, f"{data_root}/sf0.001").collect()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang").collect()
    assert sorted(map(tuple, found)) == brute_force(docs, 2000, 30)


def test_automata_are_small_and_read_back():
    found = np.array([[i // 10, i % 10 + 1, i % 7, 0] for i in range(10, 2000)], np.int32)
    for weight in (1, 300, 1 << 40):
        weights = np.full(len(found), weight)
        blob = phrases.to_bytes(found, weights, [b"w%d" % i for i in range(200)], np.zeros(200, int))
        runs, read, words, _ = phrases.from_bytes(blob)
        assert (runs == found).all() and (read == weights).all() and words.split(b"\n")[0] == b"w0"
        assert len(blob) < (8 + read.itemsize) * len(found) + 4000  # 16 bytes a run and more with 32-bit numbers


def test_a_range_is_united_in_little_memory():
    rng, n = np.random.default_rng(5), phrases.RANGE_BYTES // 24 // 6
    rows, total = [], Counter()
    for _ in range(24):  # made-up text, most of its words rare
        words = [b"w%d" % w for w in (rng.pareto(0.5, n) % 90_000).astype(int)]
        total.update(words)
        batch = pa.RecordBatch.from_arrays([pa.array([b" ".join(words).decode()]), pa.array(["en"])], ["text", "lang"])
        vocabulary, found, spelled, languages, names = phrases.batch_runs(batch)
        found, weights = phrases.united(found, np.ones(len(found), np.int64), len(vocabulary))
        rows.append((phrases.to_bytes(found, weights, spelled, languages), names))
    automata = pa.table({"automaton": pa.array([b for b, _ in rows], pa.binary()), "languages": [n for _, n in rows]})
    tracemalloc.start()
    counted = phrases.unite(automata, 30).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    single = {r["phrase"].encode(): r["n"] for r in counted if r["words"] == 1}
    assert {w: n for w, n in single.items() if n >= 30} == {w: n for w, n in total.items() if n >= 30}


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == []
