"""Near copies among documents: consistent weighted sampling over TF-IDF shingles.

A text is the bag of its runs of ``SHINGLE`` words. A run weighs as often as it
occurs in the text, less if many documents hold it. Consistent weighted
sampling draws ``BANDS * ROWS`` runs from each text so that two texts draw the
same one as often as their weighted Jaccard similarity says. Texts that agree
in all rows of a band are compared in full.

Equal texts are one node from the start. In a band, every text is compared
with the best connected ones first. Where that leaves texts of one band in
different groups, they meet again by the rarest runs they share, whatever the
size of the band. That step leaves out only pairs that cannot be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.components import connected_components
from pawnstorm.llm.storage import Scratch, table
from pawnstorm.llm.text_arrays import chunks, mix, shingles_of, texts_of, words_of

SHINGLE = 5  # words
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
LEADERS = 3  # of a band that its texts are compared with first

#: Runs in at least this share of the documents weigh less, by how many hold them.
#: At most (mean runs of a text) / share runs can be that frequent.
FREQUENT = 0.01
COUNTED_TOGETHER = 4_000_000  # runs of one task that are held before frequent ones are picked

_BLOCK = 512  # runs drawn from at once, so that the numbers stay in the processor's cache
_TIMES = mix(np.arange(BANDS * ROWS, dtype=np.uint64))[:, None] | np.uint64(1)


def _gamma_quantiles(n: int) -> np.ndarray:
    """``n`` equally likely values of the gamma distribution with shape 2."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x)


_R = _gamma_quantiles(1 << 12).astype(np.float32)
_LOG_C = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)


def draw(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` samples of a weighted set of hashes, as 64-bit numbers; all zero for the empty set.

    The random numbers r, c and b of each run and draw come from their hash.
    """
    if not len(runs):
        return np.zeros(len(_TIMES), np.uint64)
    log_w = np.log(weights).astype(np.float32)
    best = np.full(len(_TIMES), np.inf, np.float32)
    drawn = np.zeros(len(_TIMES), np.uint64)
    rows = np.arange(len(_TIMES))
    for a in range(0, len(runs), _BLOCK):
        h = runs[a:a + _BLOCK] * _TIMES
        h ^= h >> np.uint64(29)
        c = _LOG_C[h & np.uint64(0xFFFF)]
        r = _R[(h >> np.uint64(16)) & np.uint64(0xFFF)]
        b = ((h >> np.uint64(28)) & np.uint64(0xFFFF)).astype(np.float32) / 65536
        step = np.floor(log_w[a:a + _BLOCK] / r + b)
        value = c - r * (step - b + 1)
        at = value.argmin(axis=1)
        least = value[rows, at]
        better = least < best
        best[better] = least[better]
        drawn[better] = mix(runs[a + at] + step[rows, at].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[better]
    return drawn


def bags(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct runs, how often each occurs) of each text of a string column."""
    texts = texts_of(column)
    runs, text = shingles_of(words_of(texts), texts.n, SHINGLE)
    ends = np.searchsorted(text, np.arange(n + 1))
    for a, b in zip(ends, ends[1:]):
        own = np.sort(runs[a:b])
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
        yield own[new], np.diff(np.append(new, len(own)))


class Weights:
    """Weight of a run by the share of documents that hold it; 1 unless that is at least ``FREQUENT``."""

    def __init__(self, runs: np.ndarray, held_by: np.ndarray, documents: int):
        order = np.argsort(runs)
        self.runs = runs[order]
        self.factor = ((1 + np.log(documents / held_by)) / (1 - np.log(FREQUENT)))[order]

    def of(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """TF-IDF weights of the runs of one text."""
        if not len(self.runs):
            return times.astype(float)
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return times * np.where(self.runs[at] == runs, self.factor[at], 1.0)


def frequent_runs(docs: DataFrame) -> Weights:
    """Count exactly in how many documents the frequent runs occur.

    A run that is frequent overall is frequent in at least one part of the
    documents. So each task names those of its parts, and a second pass counts
    just these everywhere.
    """
    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, 0

        def frequent() -> pa.RecordBatch:
            runs, count = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"run": runs[count >= max(2, FREQUENT * n)].view(np.int64)})
        for chunk in chunks(batches):
            for runs, _ in bags(chunk.column("text"), chunk.num_rows):
                held.append(runs)
                size, n = size + len(runs), n + 1
            if size > COUNTED_TOGETHER:
                yield frequent()
                held, size, n = [], 0, 0
        if held:
            yield frequent()

    texts = docs.select("text")
    named = texts.mapInArrow(of_part, "run long").groupBy("run").agg(F.count("*").alias("parts"))
    known = np.sort(np.array([r.run for r in named.select("run").toLocalIterator()], np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, n = shared.value, 0
        total = np.zeros(len(wanted) + 1, np.int64)
        for chunk in chunks(batches):
            n += chunk.num_rows
            for runs, _ in bags(chunk.column("text"), chunk.num_rows):
                if len(wanted):
                    at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                    total[at[wanted[at] == runs]] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": np.append(some, -1), "n": np.append(total[some], n)})

    counts = texts.mapInArrow(count_known, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    documents = int(counts.loc[counts.run == -1, "n"].sum())
    counts = counts[(counts.run >= 0) & (counts.n >= FREQUENT * documents)]
    return Weights(known[counts.run.to_numpy()], counts.n.to_numpy(float), documents)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], weights: Weights) -> float:
    """Weighted Jaccard similarity of two texts' runs; 1 for two texts without words."""
    wa, wb = weights.of(*a), weights.of(*b)
    _, ia, ib = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(wa[ia], wb[ib]).sum()
    total = wa.sum() + wb.sum() - both
    return float(both / total) if total else 1.0


def runs_of(texts: DataFrame, weights: Broadcast[Weights]) -> DataFrame:
    """One row for each run of each text: the other columns of ``texts``, ``run``, ``weight`` and ``total``, the text's weight."""
    others = [c for c in texts.columns if c != "text"]

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found = [(runs, weights.value.of(runs, times)) for runs, times in bags(chunk.column("text"), chunk.num_rows)]
            sizes = [len(runs) for runs, _ in found]
            text = pa.array(np.repeat(np.arange(len(found)), sizes))
            yield pa.RecordBatch.from_pydict({c: chunk.column(c).take(text) for c in others} | {
                "run": np.concatenate([runs for runs, _ in found]).view(np.int64),
                "weight": np.concatenate([w for _, w in found]), "total": np.repeat([w.sum() for _, w in found], sizes)})

    kept = ", ".join(f"{c} {t}" for c, t in texts.dtypes if c != "text")
    return texts.mapInArrow(of_part, f"{kept}, run long, weight double, total double")


def pairs_between_groups(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of texts of different groups that can be similar enough; no pair that is gets lost.

    ``runs`` is what ``runs_of`` gives for texts with ``node``, ``component``
    (the group so far) and ``open``; one text of each pair is open.

    Put the runs in one order, the rarest first. What two texts share then lies
    at or after the first run they share, in both of them. So they can meet at
    that run only, and only if enough weight is left there in both.
    """
    runs = scratch.save(runs)
    across = (F.min("component") != F.max("component")) & F.max("open")
    shared = runs.groupBy("run").agg(F.count("*").alias("held_by"), across.alias("across")).filter("across").drop("across")
    later = Window.partitionBy("node").orderBy(F.desc("held_by"), F.desc("run")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = runs.join(shared, "run").withColumn("left", F.sum("weight").over(later))
    least = SIMILARITY * (1 - 1e-9)  # sums of weights are rounded
    meeting = scratch.save(left.filter(F.col("left") >= least * F.col("total")).drop("weight"))
    scratch.drop(runs)

    # Runs held by the same texts give the same pairs; the first of them is enough.
    holders = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"holders{seed}") for seed in (1, 2)]
    sets = meeting.groupBy("run", "held_by").agg(*holders, across.alias("across")).filter("across")
    first = sets.groupBy("holders1", "holders2").agg(F.min(F.struct("held_by", "run"))["run"].alias("run")).select("run")
    meeting = meeting.join(first, "run").select("run", "node", "component", "open", "left", "total")
    other = meeting.select("run", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", "left", "total")))
    both = meeting.filter("open").join(other, "run").filter(
        (F.col("component") != F.col("other_component"))
        & (F.least("left", "other_left") >= least / (1 + SIMILARITY) * (F.col("total") + F.col("other_total"))))
    return both.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the group of near copies it belongs to.

    ``docs`` has doc_id and text; other columns are ignored, NULL texts count
    as empty. Texts are linked if their weighted Jaccard similarity is at least
    ``SIMILARITY``, and a group is what links connect. Returns doc_id, ``node``
    (a hash of the text: equal texts share it), ``group_id`` (the least doc_id
    of the group), ``n_links`` (links of the text to different texts that were
    found) and ``stays`` (true for exactly one row of the group, with its least
    doc_id; NULL only if all are).
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(frequent_runs(docs))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def bands(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            keys = []
            for chunk in chunks([pa.RecordBatch.from_arrays([part], ["text"])]):
                for runs, times in bags(chunk.column(0), chunk.num_rows):
                    drawn = draw(runs, weights.value.of(runs, times)).reshape(BANDS, ROWS)
                    keys.append(mix((drawn * np.arange(3, 2 * ROWS + 3, 2, dtype=np.uint64)).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)))
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(flat))

    marked = scratch.save(docs.select("doc_id", F.xxhash64("text").alias("node"), bands("text").alias("bands"))
                          .withColumn("row", F.monotonically_increasing_id()))
    nodes = marked.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    members = nodes.select("node", "first_id", F.explode("bands").alias("band"))
    crowds = scratch.save(members.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1"))
    members = scratch.save(members.join(crowds, "band"))
    known = members.groupBy("node").agg(F.sum("crowd").alias("fame"), F.first("first_id").alias("first_id"))

    texts = docs.select(F.xxhash64("text").alias("node"), "doc_id", "text").join(known.select("node", "first_id"), "node")
    texts = scratch.save(texts.filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "text"))

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(*(next(bags(x.slice(i, 1), 1)) for x in (a, b)), weights.value) for i in range(len(a))], pa.float64())

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        full = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        full = full.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return scratch.save(full.select("a", "b", compared("text_a", "text_b").alias("like")).filter(F.col("like") >= SIMILARITY).select("a", "b").distinct())

    members = scratch.save(members.join(known.select("node", "fame"), "node").select("node", "band", "crowd", "fame"))
    ranked = members
    links, apart = None, members.select("node", "band")
    for _ in range(LEADERS):
        leader = ranked.groupBy("band").agg(F.max(F.struct("fame", "node"))["node"].alias("leader"))
        pairs = scratch.save(apart.join(leader, "band").filter("node <> leader"))
        new = linked(pairs.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())
        links = new if links is None else links.unionByName(new)
        met = new.select("a", "b").unionByName(new.select(F.col("b").alias("a"), F.col("a").alias("b")))
        apart = scratch.save(pairs.join(met.withColumnsRenamed({"a": "node", "b": "leader"}), ["node", "leader"], "left_anti").select("node", "band"))
        if apart.isEmpty():
            break
        ranked = ranked.join(leader.withColumnRenamed("leader", "node"), ["band", "node"], "left_anti")

    links = scratch.save(links.distinct())
    groups = scratch.save(connected_components(links, scratch))

    # Two texts of a band are settled if they are in one group. Otherwise at
    # least one of them is outside the group of the band's first leader. In a
    # band of two, the texts have been compared.
    grouped = members.filter("crowd > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = grouped.groupBy("band").agg(F.max(F.struct("fame", "node", "component"))["component"].alias("main"),
                                       (F.min("component") != F.max("component")).alias("mixed")).filter("mixed")
    unsettled = grouped.join(main, "band").groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("open"))
    new = linked(pairs_between_groups(runs_of(texts.join(unsettled, "node"), weights), scratch))
    if not new.isEmpty():
        links = scratch.save(links.unionByName(new).distinct())
        groups = scratch.save(connected_components(links, scratch))
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    placed = marked.select("doc_id", "node", "row").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node", "row")).alias("least"))
    return (placed.join(first, "component").join(ends, "node", "left")
            .select("doc_id", "node", F.col("least.doc_id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("row") == F.col("least.row")).alias("stays")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, with the columns of ``docs``: one with the least doc_id.

    Among rows equal in doc_id and text, a hash of all columns decides.
    """
    groups = near_copies(docs).groupBy(F.col("doc_id").alias("_id"), F.col("node").alias("_node"))
    stay = groups.agg(F.count("*").alias("_rows"), F.max("stays").alias("_stays")).filter("_stays")
    stay = Scratch(docs.sparkSession, "near-copies-kept").save(stay.drop("_stays"))
    node = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))

    def kept(of: DataFrame) -> DataFrame:
        return docs.join(of, docs["doc_id"].eqNullSafe(of["_id"]) & (node == of["_node"]), "left_semi")

    row = F.struct(*docs.columns)
    repeated = kept(stay.filter("_rows > 1")).groupBy("doc_id", node.alias("_node")).agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("_row"))
    return kept(stay.filter("_rows = 1")).unionByName(repeated.select("_row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(table(spark, tables_dir, "documents")).drop("node")
