"""Code length of texts under prediction by partial matching (PPM), beside a word count model.

Each context of up to ``ORDER`` bytes predicts the bytes seen after it and
keeps a share for an escape to the next shorter context, in which the bytes
already ruled out are excluded. Every continuation seen in training counts.

The documents are dealt into shards. A shard asks for the probability of each
distinct run of bytes and the count of each distinct word that it holds. Spark
sums the counts of all shards, works out the probabilities from the shortest
contexts to the longest, and joins them to the questions. So no task holds more
than its share of the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.labels import held_out
from pawnstorm.llm.storage import Scratch, table
from pawnstorm.llm.text_arrays import Texts, chunks, mix, texts_of, words_of

ORDER = 6  # bytes of context

SHARD_BYTES = 21 << 19  # of text in a shard, about
PART_BYTES = 16 << 20  # of text whose questions are answered together, about
POSITIONS = 1 << 20  # looked up at once
MOST_TEXTS = 256  # looked up at once: a text's number takes the 8 bits that a run leaves

RUNS, WORDS = 0, 1  # kinds of questions
KEY_BITS = 8 * (ORDER + 1), 63
ANSWER = np.float32, np.float64  # word counts must be exact

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RUN_BITS = np.uint64((1 << 8 * (ORDER + 1)) - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
_GATHER = np.uint64(pow(int(_SPREAD), -1, 1 << 64))


def byte_runs(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(the last ``ORDER + 1`` bytes as one number, text) at every position of every text, A-Z in lower case.

    A text is preceded by zero bytes and ended by one, which counts as a position.
    """
    n, lead = texts.n, ORDER + 1  # the end mark of a text is the first of the zeros before the next
    sizes = np.diff(texts.bounds)
    begins = texts.bounds[:-1] + (np.arange(n) + 1) * lead
    real = np.ones(len(texts.data) + (n + 1) * lead, bool)
    real[:1] = False
    for back in range(1, lead):
        real[begins - back] = real[-back] = False
    padded = np.zeros(len(real) + 1, np.uint8)
    is_text = real.copy()
    is_text[begins + sizes] = False
    padded[1:][is_text] = _LOWER[texts.data]
    edges = np.append(begins, len(real))
    for a in range(lead, len(real), POSITIONS):
        b = min(a + POSITIONS, len(real))
        eight = np.ndarray((b - a,), ">u8", padded, a - lead + 1, (1,))  # the bytes up to each position, the last one lowest
        first, last = np.searchsorted(edges, [a, b - 1], side="right") - 1
        of = np.repeat(np.arange(first, last + 1), np.diff(np.clip(edges[first:last + 2], a, b)))
        yield eight[real[a:b]].astype(np.uint64) & _RUN_BITS, of[real[a:b]]


class Table:
    """Numbers by 64-bit key, found for many keys at once.

    Keys that are spread evenly over ``key_bits`` bits need no scrambling.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, key_bits: int = 0):
        self.spread = (lambda k: k << np.uint64(64 - key_bits)) if key_bits else mix
        self.bits = np.uint64(64 - max(1, int(2 * len(keys)).bit_length()))
        hashed = self.spread(keys)
        order = np.argsort(hashed)
        self.keys, self.values = np.append(keys[order], np.uint64(0)), np.append(values[order], values.dtype.type(0))
        slots = (hashed[order] >> self.bits).astype(np.int64)
        self.first = np.searchsorted(slots, np.arange((1 << (64 - int(self.bits))) + 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where there is none."""
        found = np.full(len(keys), np.nan, self.values.dtype)
        slot = (self.spread(keys) >> self.bits).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        left = np.flatnonzero(at < end)
        at, end, wanted = at[left], end[left], keys[left]
        while len(left):
            hit = self.keys[at] == wanted
            found[left[hit]] = self.values[at[hit]]
            at = at + 1
            more = ~hit & (at < end)
            left, at, end, wanted = left[more], at[more], end[more], wanted[more]
        return found


class Trie:
    """A model that fits in memory, as that of the shortest contexts does.

    It has for each order the log probability of each byte after its context, and the cost of leaving a context.
    """

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``orders`` has (run, count, count of its context) for contexts of 0, 1, ... bytes."""
        self.seen, self.leave = [], []
        shorter = None
        for order, (runs, count, total) in enumerate(orders):
            sort = np.argsort(runs)
            runs, share = runs[sort], ((count - 0.5) / total)[sort]
            contexts, where = np.unique(runs >> np.uint64(8), return_inverse=True)
            escape = 1 - np.bincount(where, share, len(contexts))
            if shorter is None:  # what was never seen at all shares the escape evenly
                ruled_out = np.bincount(where, minlength=len(contexts)) / 256 if len(runs) < 256 else np.zeros(len(contexts))
            else:
                at = np.searchsorted(shorter[0], runs & np.uint64((1 << 8 * order) - 1))
                ruled_out = np.bincount(where, shorter[1][at], len(contexts))
            self.seen.append(Table(runs, np.log10(share)))
            self.leave.append(Table(contexts, np.log10(np.maximum(escape, 1e-12)) - np.log10(np.maximum(1 - ruled_out, 1e-12))))
            shorter = runs, share

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run, given the bytes before."""
        total = np.zeros(len(runs))
        left = np.arange(len(runs))
        for order in range(len(self.seen) - 1, -1, -1):
            now = runs[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            found = self.seen[order].find(now)
            missing = np.isnan(found)
            total[left] += np.where(missing, 0, found)
            left = left[missing]
            if not len(left):
                return total
            total[left] += np.nan_to_num(self.leave[order].find(now[missing] >> np.uint64(8)))
        total[left] -= np.log10(256)
        return total


def _run_keys(runs: np.ndarray) -> np.ndarray:
    """A number of ``KEY_BITS[RUNS]`` bits for each run, spread evenly."""
    return runs * _SPREAD & _RUN_BITS


def _runs_of_keys(keys: np.ndarray) -> np.ndarray:
    return keys * _GATHER & _RUN_BITS


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(1)


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well for rising or small numbers."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each row of ``packed`` ones."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]


def _changes(rising: np.ndarray) -> np.ndarray:
    """Where each new number begins."""
    return np.flatnonzero(np.append(True, rising[1:] != rising[:-1])[:len(rising)])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ones of rising ``keys`` with the sums of ``n``."""
    new = _changes(keys)
    return keys[new], np.add.reduceat(n, new, dtype=n.dtype) if len(new) else n


def distinct_keys(shard: pa.Table, edges: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(kind, part, keys, n): the distinct keys in the texts, rising, and how often each occurs in learned ones.

    ``edges`` has for each kind where the keys of its parts begin, and their end.
    The keys are sorted in one array and then counted part by part, so that little else is held beside it.
    """
    size = (pc.sum(pc.binary_length(shard["text"])).as_py() or 0) + len(shard)  # there are fewer words than positions
    room = np.empty(size, np.uint64)
    for kind in (RUNS, WORDS):
        at = 0
        for chunk in chunks(shard.to_batches()):
            texts, learned = texts_of(chunk["text"]), chunk["learned"].to_numpy(zero_copy_only=False)
            words = words_of(texts) if kind == WORDS else None
            for keys, of in [(_word_keys(words.hashes), words.text)] if words else ((_run_keys(r), of) for r, of in byte_runs(texts)):
                room[at:at + len(keys)] = keys << np.uint64(1) | learned[of]  # the lowest bit says whether the text is learned
                at += len(keys)
        marked = room[:at]
        marked.sort()
        cuts = np.searchsorted(marked, edges[kind] << np.uint64(1)).tolist()
        cuts[-1] = at  # the end of the words' keys has no room for another bit
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            new = _changes(marked[a:b])
            keys = marked[a:b][new]
            times = np.diff(new, append=b - a).astype(np.uint32) * (keys & np.uint64(1)).astype(np.uint32)
            yield kind, part, *_summed(keys >> np.uint64(1), times)


def run_sums(texts: Texts, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each of up to ``MOST_TEXTS`` texts the sum of its runs' values; ``keys`` are rising and hold all runs."""
    sums = np.zeros(texts.n)
    for runs, of in byte_runs(texts):
        marked = _run_keys(runs) << np.uint64(8) | of.astype(np.uint64)
        marked.sort()
        own = marked >> np.uint64(8)
        new = _changes(own)
        found = np.repeat(values[np.searchsorted(keys, own[new])], np.diff(new, append=len(own)))
        sums += np.bincount((marked & np.uint64(255)).astype(np.int64), found, texts.n)
    return sums


def run_probabilities(runs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Add ``value`` to ``runs``: log10 probability of the last byte of each ``run``, given the bytes before.

    ``n`` says how often a run was learned. Runs that were not learned at all
    may be among them; each run has one row. The second table is one of
    ``scratch`` that the first still reads.
    """
    def last(count: int) -> DataFrame:
        """The runs cut to their last ``count`` bytes."""
        return runs.groupBy(F.col("run").bitwiseAND((1 << 8 * count) - 1).alias("run")).agg(F.sum("n").alias("n"))

    pairs = last(2).toArrow()  # 65,536 at most
    pair, n = pairs["run"].to_numpy().astype(np.uint64), pairs["n"].to_numpy().astype(float)
    single = np.bincount((pair & np.uint64(255)).astype(int), n, 256)
    context = np.bincount((pair >> np.uint64(8)).astype(int), n, 256)[(pair >> np.uint64(8)).astype(int)]
    seen, used = np.flatnonzero(single), n > 0
    orders = [(seen.astype(np.uint64), single[seen], np.full(len(seen), n.sum())), (pair[used], n[used], context[used])]
    scores = Trie([o for o in orders if len(o[0])]).score(pair)
    shorter = F.broadcast(runs.sparkSession.createDataFrame(
        pa.table({"tail": pair.astype(np.int64), "shorter": scores}), "tail long, shorter double"))

    same = Window.partitionBy(F.shiftright("run", 8))  # 256 rows at most
    learned = F.col("n") > 0
    for order in range(2, ORDER + 1):
        cut = (runs if order == ORDER else last(order + 1)).withColumn("tail", F.col("run").bitwiseAND((1 << 8 * order) - 1))
        cut = cut.join(shorter, "tail").withColumns({
            "total": F.greatest(F.sum("n").over(same), F.lit(1)), "kinds": F.count_if(learned).over(same),
            "ruled_out": F.sum(F.when(learned, F.pow(F.lit(10.0), "shorter")).otherwise(0.0)).over(same)})
        leave = F.log10(F.col("kinds") * 0.5 / F.col("total")) - F.log10(F.greatest(1 - F.col("ruled_out"), F.lit(1e-12)))
        value = (F.when(learned, F.log10((F.col("n") - 0.5) / F.col("total")))
                 .when(F.col("kinds") > 0, leave + F.col("shorter")).otherwise(F.col("shorter")))
        if order < ORDER:
            read, shorter = shorter, scratch.save(cut.select(F.col("run").alias("tail"), value.alias("shorter")))
            if order > 2:
                scratch.drop(read)
    return cut.select(*runs.columns, value.alias("value")), shorter


def score_texts(docs: DataFrame, learn: DataFrame | Column) -> DataFrame:
    """The probability of every text of ``docs`` under two models trained on the texts of ``learn``.

    Both have doc_id and text. ``learn`` may also be a condition that chooses
    rows of ``docs``; then each text is read once for both uses. NULL texts
    are empty. Words are compared in lower case (A-Z only), and every text ends
    with an end mark that counts as a word. Returns doc_id, n_tokens, n_known
    (words that occur in ``learn``), train_tokens, base_score (log10
    probability by single word counts, one added to each and one more for the
    unknown word) and score (log10 probability by PPM, end mark included).
    """
    scratch = Scratch(docs.sparkSession, "ppm")

    def rows(of: DataFrame, learned: Column, scored: bool) -> DataFrame:
        return of.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                         F.coalesce(learned, F.lit(False)).alias("learned"), F.lit(scored).alias("scored"))

    if isinstance(learn, DataFrame):
        docs = rows(docs, F.lit(False), True).unionByName(rows(learn, F.lit(True), False))
    else:
        docs = rows(docs, learn, True)
    size, n_learned = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0)), F.count_if("learned")).head()
    shards, parts = (max(1, -(-size // most)) for most in (SHARD_BYTES, PART_BYTES))
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
    edges = [np.array([(i << bits) // parts for i in range(parts + 1)], np.uint64) for bits in KEY_BITS]

    def ask(shard: pa.Table) -> pa.Table:
        rows = []
        for kind, part, keys, n in distinct_keys(shard, edges):
            if len(keys):
                rows.append((kind, part, shard["shard"][0].as_py(), packed(keys), packed(n)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["kind", "part", "shard", "keys", "n"])

    def add_up(asked: pa.Table) -> pa.Table:
        keys, n = np.concatenate(unpacked(asked["keys"], np.uint64)), np.concatenate(unpacked(asked["n"], np.uint32)).astype(np.int64)
        order = np.argsort(keys, kind="stable")  # quick for the rising keys of each shard
        keys, n = _summed(keys[order], n[order])
        kind, part = asked["kind"][0].as_py(), asked["part"][0].as_py()
        return pa.table({"kind": np.full(len(keys), kind, np.int32), "part": np.full(len(keys), part),
                         "run": (_runs_of_keys(keys) if kind == RUNS else keys).view(np.int64), "n": n})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        kind = asked["kind"][0].as_py()
        keys = known["run"].to_numpy().view(np.uint64)
        keys = _run_keys(keys) if kind == RUNS else keys
        order = np.argsort(keys)
        keys, values = keys[order], known["value"].to_numpy()[order].astype(ANSWER[kind])
        answers = [packed(values[np.searchsorted(keys, wanted)]) for wanted in unpacked(asked["keys"], np.uint64)]
        return asked.select(["kind", "part", "shard"]).append_column("answers", pa.array(answers, pa.binary()))

    def score(shard: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by([("kind", "ascending"), ("part", "ascending")])
        values = [np.concatenate([np.empty(0, ANSWER[kind]), *unpacked(answered.filter(pc.field("kind") == kind)["answers"], ANSWER[kind])])
                  for kind in (RUNS, WORDS)]
        found = [(kind, keys) for kind, _, keys, _ in distinct_keys(shard, edges)]
        keys = [np.concatenate([k for kind, k in found if kind == wanted]) for wanted in (RUNS, WORDS)]
        counts = Table(keys[WORDS], values[WORDS], KEY_BITS[WORDS])
        sums, at = np.zeros((4, len(shard))), 0
        for chunk in chunks(shard.to_batches(MOST_TEXTS), most=POSITIONS):
            texts, own = texts_of(chunk["text"]), slice(at, at + len(chunk))
            sums[0, own] = run_sums(texts, keys[RUNS], values[RUNS])
            words = words_of(texts)
            count = counts.find(_word_keys(words.hashes))
            for i, weights in enumerate((np.log10(count + 1), count > 0, None), 1):
                sums[i, own] = np.bincount(words.text, weights, texts.n)
            at += len(chunk)
        return pa.table({"doc_id": shard["doc_id"], "score": sums[0], "logs": sums[1],
                         "known": sums[2].astype(np.int64), "words": sums[3].astype(np.int64)}).filter(shard["scored"])

    by_shard = docs.groupBy("shard")
    asked = by_shard.applyInArrow(ask, "kind int, part long, shard long, keys binary, n binary")
    counts = scratch.save(asked.groupBy("kind", "part").applyInArrow(add_up, "kind int, part long, run long, n long"))
    words = counts.filter(F.col("kind") == WORDS)
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).head()
    n_all, n_distinct = n_words + n_learned, distinct + (n_learned > 0)

    known, read = run_probabilities(counts.filter(F.col("kind") == RUNS), scratch)
    known = scratch.save(known.unionByName(words.withColumn("value", F.col("n").cast("double"))).drop("n"))
    scratch.drop(counts)
    scratch.drop(read)
    answered = asked.drop("n").groupBy("kind", "part").cogroup(known.groupBy("kind", "part")).applyInArrow(
        answer, "kind int, part long, shard long, answers binary")
    result = T.StructType([docs.schema["doc_id"]]).add("score", "double").add("logs", "double").add("known", "long").add("words", "long")
    rows = by_shard.cogroup(answered.groupBy("shard")).applyInArrow(score, result)
    n_tokens = F.col("words") + 1
    return rows.select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("known") + int(n_learned > 0)).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(n_learned + 1)) - n_tokens * float(np.log10(n_all + n_distinct + 1))).alias("base_score"), "score")


def document_code_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both scores of every document, learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs, ~out).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
