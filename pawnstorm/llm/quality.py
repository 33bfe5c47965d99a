"""Document quality from simple statistics of a text, by a kernel method that sums over partitions.

Random Fourier features of the statistics approximate a Gaussian kernel. Ridge
regression on them needs only sums over the rows, which each partition adds up
by itself, so every labelled document counts however many there are. Isotonic
regression turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.labels import held_out, training_labels
from pawnstorm.llm.storage import Scratch, table
from pawnstorm.llm.text_arrays import Texts, chunks, texts_of, words_of

FEATURES = 256
WIDTH = 2.5  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-4  # for each row
BINS = 2000  # of raw scores, for calibration
GROUPS = 32  # partial sums that reach the driver

_KINDS = 8  # of bytes: white space, line end, a-z, A-Z, digits, sentence marks, other ASCII, rest
_KIND = np.full(256, 7, np.int64)
_KIND[:128] = 6
_KIND[list(b" \t\r\x0b\x0c")] = 0
_KIND[10] = 1
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 2, 3, 4
_KIND[list(b".,;:'\"-()")] = 5

N_STATISTICS = _KINDS + 7


def statistics(texts: Texts) -> np.ndarray:
    """``N_STATISTICS`` numbers for each text: shares of kinds of bytes, then size, word lengths and repetition."""
    n, sizes = texts.n, np.diff(texts.bounds)
    kinds = np.bincount(_KIND[texts.data] + np.repeat(np.arange(n) * _KINDS, sizes), minlength=n * _KINDS).reshape(n, _KINDS)
    words = words_of(texts)
    count = words.per_text(n)
    some = np.maximum(count, 1)
    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(words.text, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(words.text, lengths**2, n) / some - mean**2, 0))
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    order = np.lexsort((words.hashes, words.text))
    h, t = words.hashes[order], words.text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    distinct = np.bincount(t[new], minlength=n)
    return np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], np.log1p(count), np.log1p(mean), np.log1p(spread),
        distinct / some, distinct / np.sqrt(some), np.bincount(words.text[1:][again], minlength=n) / some,
        np.log1p(count / (kinds[:, 1] + 1)),
    ]).astype(np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def text_statistics(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``statistics`` of a string column; NULL counts as an empty text."""
    for part in parts:
        rows = [statistics(texts_of(c.column(0))) for c in chunks([pa.RecordBatch.from_arrays([part], ["text"])])]
        rows = np.concatenate(rows) if rows else np.empty((0, N_STATISTICS), np.float32)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


@dataclass
class Model:
    """Centre and scale of the statistics, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def mapped(self, column: pa.Array) -> np.ndarray:
        """Random Fourier features of a column of statistics, with a constant."""
        x = (column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS) - self.mean) / self.scale
        rng = np.random.default_rng(0)
        turned = np.clip(x, -8, 8) @ (rng.standard_normal((N_STATISTICS, FEATURES)) / WIDTH) + rng.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.cos(turned) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def scores(self, column: pa.Array) -> np.ndarray:
        """Uncalibrated scores of a column of statistics."""
        return self.mapped(column) @ self.weights


def isotonic(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means`` by squares weighted with ``counts``."""
    blocks: list[list[float]] = []
    for n, mean in zip(counts, means):
        blocks.append([n, mean, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            n2, m2, k2 = blocks.pop()
            n1, m1, k1 = blocks[-1]
            blocks[-1] = [n1 + n2, (n1 * m1 + n2 * m2) / (n1 + n2), k1 + k2]
    return np.repeat([b[1] for b in blocks], [int(b[2]) for b in blocks])


def _added(vectors: Iterator[np.ndarray]) -> pa.RecordBatch | None:
    total = None
    for v in vectors:
        total = v if total is None else total + v
    return None if total is None else pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def fit(rows: DataFrame) -> Model:
    """Learn from all ``rows``, which have ``statistics`` and a 0/1 ``label``.

    Without rows every score is 0.5.
    """
    column = F.col("statistics")
    spread = rows.agg(F.count("*"), *(f(column[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS))).head()
    n = spread[0]
    model = Model(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not n:
        return model
    model.mean = np.array(spread[1:1 + N_STATISTICS])
    model.scale = np.maximum(np.array(spread[1 + N_STATISTICS:]), 1e-3)

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def products():
            for batch in batches:
                z = model.mapped(batch.column("statistics"))
                y = batch.column("label").to_numpy(zero_copy_only=False)
                yield np.column_stack([z.T @ z, z.T @ y])
        if (sums := _added(products())) is not None:
            yield sums

    def group_sums(part: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_added(np.frombuffer(b.as_py()) for b in part.column("sums"))])

    partial = rows.select("statistics", "label").mapInArrow(partition_sums, "sums binary")
    grouped = partial.groupBy((F.xxhash64("sums") % GROUPS).alias("part")).applyInArrow(group_sums, "sums binary").collect()
    sums = sum(np.frombuffer(r.sums) for r in grouped).reshape(FEATURES + 1, FEATURES + 2)
    ridge = np.diag(np.append(np.full(FEATURES, RIDGE * n + 0.01), 0))
    model.weights = np.linalg.lstsq(sums[:, :-1] + ridge, sums[:, -1], rcond=None)[0]

    binned = F.floor(F.least(F.greatest(raw_score(model)(column) + 1, F.lit(0.0)), F.lit(3.0)) * (BINS / 3)).alias("bin")
    curve = rows.groupBy(binned).agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("bin").collect()
    counts = np.array([r.n for r in curve], float)
    model.raw = (np.array([r.bin for r in curve]) + 0.5) * 3 / BINS - 1
    # One doubtful row of each label keeps probabilities off 0 and 1.
    level = isotonic(counts, np.array([r["mean"] for r in curve]))
    size = np.array([counts[level == v].sum() for v in level])
    model.probability = (level * size + 0.5) / (size + 1)
    return model


def raw_score(model: Model):
    """The uncalibrated score as a function of the ``statistics`` column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def raw(part: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(part))
    return raw


def score_quality(measured: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: better) to rows with ``statistics``."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(part: pa.Array) -> pa.Array:
        m = shared.value
        raw = m.scores(part)
        # A trace of the raw score keeps the order of documents on one step of the curve.
        return pa.array(0.999 * np.interp(raw, m.raw, m.probability) + 0.001 * np.clip((raw + 1) / 3, 0, 1))
    return measured.withColumn("quality_score", score("statistics"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from all labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents")
    measured = Scratch(spark, "quality").save(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")))
    known = measured.join(training_labels(table(spark, tables_dir, "labels"), "quality"), "doc_id")
    scored = score_quality(measured, fit(known))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
