"""Operators on documents, held against plain Python on small rows that are made up here."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pawnstorm.llm import decontaminate, line_dedup, near_copies, order_minhash, ppm, quality, toxicity

ODD = [None, "", " ", "\n\n", "one", "x" * 50_000, "a b " * 20_000, "é漢😀 \x00 \u0085"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts):
    """Documents with a column that clashes with names used inside the operators."""
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, copy string")


def close_lines(a: list[str], b: list[str]) -> bool:
    """At most one word inserted, deleted or changed, which is a fifth of the letters at most if the line is short."""
    def may_go(words: list[str], i: int) -> bool:
        return len(words) >= 10 or len(words[i]) * 5 <= len(" ".join(words))
    return a == b or any(
        a[:i] == b[:i] and a[i + x:] == b[i + y:] and (not x or may_go(a, i)) and (not y or may_go(b, i))
        for x, y in ((1, 1), (0, 1), (1, 0)) for i in range(min(len(a) - x, len(b) - y) + 1))


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    base = [prose(i, 12) for i in range(12)] + [prose(i, 4 + i % 7) for i in range(20, 34)] + ["short line", "short lime", "one", "a"]
    texts = [None, "", "\n"]
    for _ in range(40):
        lines = []
        for _ in range(6):
            words = rng.choice(base).split(" ")
            at = rng.randrange(len(words))
            words[at:at + rng.choice((0, 1))] = rng.choice(([], ["new"], words[at:at + 1]))
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            again = line.strip() and any(
                line == s or s.strip() and close_lines(words, s.split(" ")) for s in seen)
            seen.append(line)
            if not again:
                kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == expected


def test_leaks_are_found_and_odd_texts_are_clean(spark):
    items = [prose(50, 30), prose(51, 60), "tiny item here", None, ""]
    words = items[1].split()
    texts = ODD + [f"{prose(1, 40)} {items[0].upper()}\n{prose(2, 9)}", " ".join([*words[:-2], "other", "end", prose(3, 50)]),
                   " ".join([*words[:30], prose(4, 60)]), "a tiny item here b", prose(5, 100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert got == {(n, 0), (n + 1, 1), (n + 3, 2)}
    assert decontaminate.drop_leaks(frame(spark, texts), benchmark).count() == len(texts) - 3
    assert decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_near_copies_form_groups(spark):
    texts = ODD[3:] + [prose(i, 120) for i in range(20)]
    for i in range(6):  # copies with one changed word, and equal copies
        words = texts[8].split()
        words[20 * i] = "changed"
        texts += [" ".join(words), texts[9]]
    groups = {r.doc_id: (r.group_id, r.stays) for r in near_copies.near_copies(frame(spark, texts)).collect()}
    first = len(ODD[3:]) + 20
    assert {groups[i][0] for i in range(first, len(texts), 2)} == {8}
    assert {groups[i][0] for i in range(first + 1, len(texts), 2)} == {9}
    assert all(groups[i] == (i, True) for i in range(5, first))
    kept = near_copies.drop_near_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "copy"]
    assert kept.count() == len({g for g, _ in groups.values()}) == sum(s for _, s in groups.values())
    assert near_copies.near_copies(frame(spark, texts).limit(0)).count() == 0


def test_one_row_stays_of_rows_that_repeat(spark):
    a, b, c = (prose(i, 50) for i in range(3))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, b, "x"), (None, b, "x"), (3, c, "x"), (None, c, "x"), (4, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    assert near_copies.near_copies(docs).filter("stays").count() == 4
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, b), (1, a), (3, c), (4, "")]


def test_near_copies_are_found_in_a_large_family_on_one_template(spark):
    template, texts = prose(0, 400), []
    for i in range(150):  # the two texts of a pair are 0.82 alike, all others 0.78: what all hold weighs less
        own = prose(1000 + i, 10).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:2], prose(5000 + i, 8)])]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert groups == {i: i - i % 2 for i in range(len(texts))}


def test_consistent_sampling_estimates_weighted_similarity():
    rng = np.random.default_rng(0)
    hits, true = [], []
    for _ in range(40):
        runs = rng.integers(1, 2**62, 60).astype(np.uint64)
        a, b = rng.uniform(0.3, 3, (2, 60))
        hits.append(np.mean(near_copies.draw(runs, a) == near_copies.draw(runs, b)))
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(hits) - np.mean(true)) < 0.04


def test_fingerprints_compare_with_the_next_document(spark):
    texts = [*ODD, prose(1, 300), prose(2, 200), prose(2, 200)]
    got = {r.doc_id: r for r in order_minhash.fingerprint_edits(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        assert got[i].n_chars == len(text)
        changed = order_minhash.edited(text, other)
        assert got[i].fingerprint == order_minhash.written(order_minhash.sketch(text))
        assert got[i].edited_fingerprint == order_minhash.written(order_minhash.sketch(changed))
        assert got[i].near_next == order_minhash.likeness(order_minhash.sketch(text), order_minhash.sketch(other))
    assert got[len(texts) - 1].near_next == 1.0


def test_code_lengths_match_word_counts_and_sum_to_one(spark):
    texts = [*ODD, *(prose(i, 80) for i in range(12)), "The the THE unseen"]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in ppm.score_texts(docs, docs.filter("doc_id < 15")).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for t in tokens[:15] for w in t)
    n = sum(count.values())
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in count for w in t), n)
        base = sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in t)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0

    runs = np.array([sum(b << 8 * k for k, b in enumerate(reversed(c))) for c in (b"abcabd", b"abcabd", b"bcabda", b"cabdab")], np.uint64)
    orders = []
    for order in range(3):
        cut, times = np.unique(runs & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
        context = cut >> np.uint64(8)
        orders.append((cut, times.astype(float), np.array([times[context == c].sum() for c in context], float)))
    trie = ppm.Trie(orders)
    for before in (0x6162, 0x6461, 0x7A7A):
        every = (np.uint64(before) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** trie.score(every)).sum() == pytest.approx(1, abs=1e-3)


def test_code_lengths_use_every_continuation(spark):
    """Contexts seen once among ten million bytes still predict, and unseen bytes fall back through all orders."""
    rare = "qzjxkvwpybfg"
    docs = spark.range(11).select(F.col("id").alias("doc_id"), F.expr(f"IF(id = 10, '{rare}', repeat('on and ', 150000))").alias("text"))
    score = ppm.score_texts(docs.filter("doc_id = 10"), docs).head().score
    assert score == pytest.approx(math.log10(0.5 / 11) + len(rare) * math.log10(0.5))

    texts = [*ODD, *(prose(i, 60) for i in range(8)), "The the THE unseen", "zebra \u00e9t\u00e9 42"]
    docs = frame(spark, texts)
    got = {r.doc_id: r.score for r in ppm.score_texts(docs, F.col("doc_id") % 3 > 0).collect()}

    def runs(text):
        data = bytes(ppm.ORDER) + bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()) + b"\0"
        return np.array([int.from_bytes(data[i:i + ppm.ORDER + 1]) for i in range(len(data) - ppm.ORDER)], np.uint64)
    learned, orders = np.concatenate([runs(t) for i, t in enumerate(texts) if i % 3]), []
    for order in range(ppm.ORDER + 1):
        cut, times = np.unique(learned & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
        _, context = np.unique(cut >> np.uint64(8), return_inverse=True)
        orders.append((cut, times.astype(float), np.bincount(context, times)[context]))
    trie = ppm.Trie(orders)
    assert got == {i: pytest.approx(trie.score(runs(t)).sum(), rel=1e-6) for i, t in enumerate(texts)}


def test_keys_of_a_shard_need_little_memory():
    rng = np.random.default_rng(3)  # made-up text
    texts = [*ODD, *(rng.choice(list(b"abcd efgh"), 300_000).astype(np.uint8).tobytes().decode() for _ in range(10))]
    shard = pa.table({"text": texts, "learned": [i % 3 > 0 for i in range(len(texts))]})
    edges = [np.array([(i << bits) // 5 for i in range(6)], np.uint64) for bits in ppm.KEY_BITS]
    tracemalloc.start()
    found = list(ppm.distinct_keys(shard, edges))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = [len((t or "").encode()) for t in texts]
    kept = sum(keys.nbytes + n.nbytes for _, _, keys, n in found)
    assert peak < 8 * sum(size) + 1.5 * kept + 12e6
    positions, words = (sum(int(n.sum()) for k, _, _, n in found if k == kind) for kind in (ppm.RUNS, ppm.WORDS))
    assert positions == sum(n + 1 for i, n in enumerate(size) if i % 3)
    assert words == sum(len((t or "").encode().split()) for i, t in enumerate(texts) if i % 3)


def test_quality_and_toxicity_learn_and_score_odd_texts(spark):
    rng = random.Random(1)
    good = [prose(i, 60) for i in range(60)]
    bad = [" ".join(w + "###" for w in prose(100 + i, 60).split()) for i in range(60)]
    docs = frame(spark, good + bad + ODD)
    measured = docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    known = measured.filter("doc_id < 120 AND doc_id % 3 > 0").withColumn("label", (F.col("doc_id") < 60).cast("int"))
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(measured, quality.fit(known)).collect()}
    assert min(scores[i] for i in range(0, 60, 3)) > max(scores[i] for i in range(60, 120, 3))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 120 + len(ODD)

    insulting = [" ".join(rng.sample(t.split() + ["idiot", "idiot"], len(t.split()) + 2)) for t in good]
    net = toxicity.train(good[:45] + insulting[:45], [0] * 45 + [1] * 45, 0.5)
    rows = toxicity.score_toxicity(frame(spark, good[45:] + insulting[45:] + ODD), net).collect()
    assert all(0 <= r.toxicity <= 1 for r in rows)
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id >= 15) for r in rows if r.doc_id < 30]) > 0.9
