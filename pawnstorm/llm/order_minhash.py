"""Document fingerprints that follow edit distance: order MinHash.

Every k-mer of a text (a run of ``K`` code points) is numbered by how often it
has occurred before, so repeats count as different elements. Each of
``N_HASHES`` hash functions selects the ``L`` elements with the least hashes,
puts them back in text order and hashes that tuple. Texts agree in a tuple
only if they share the k-mers *and* their order, which plain MinHash ignores.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.storage import table
from pawnstorm.llm.text_arrays import mix

K = 8  # a power of two
L = 2
N_HASHES = 64

_BLOCK = 1024  # k-mers hashed at once, so that the hashes stay in the processor's cache
_TIMES = mix(np.arange(N_HASHES, dtype=np.uint64)).astype(np.uint32).reshape(N_HASHES, 1) | np.uint32(1)
_JOIN = mix(np.arange(100, 100 + K, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_NONE = np.uint32(0xFFFFFFFF)
_ROWS = np.arange(N_HASHES)
_hashes = np.empty((N_HASHES, _BLOCK), np.uint32)  # reused for every block


def _mix32(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _occurrences(hashes: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    n = len(hashes)
    order = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    order.sort()
    value, place = (order >> np.uint64(32)).astype(np.uint32), order.astype(np.uint32)
    new = np.ones(n, bool)
    new[1:] = value[1:] != value[:-1]
    runs = np.flatnonzero(new)
    if len(runs) == n:
        return np.zeros(n, np.uint32)
    number = np.arange(n) - np.repeat(runs, np.diff(np.append(runs, n)))
    out = np.empty(n, np.uint32)
    out[place] = number
    return out


def _least(elements: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` least hashes of a block of elements by every hash function, and their places."""
    hashes = _hashes[:, :len(elements)]
    np.multiply(elements, _TIMES, out=hashes)
    least, places = np.empty((2, count, N_HASHES), np.int64)
    for i in range(count):
        places[i] = at = hashes.argmin(axis=1)
        least[i] = hashes[_ROWS, at]
        hashes[_ROWS, at] = _NONE
    return least, places


@dataclass
class Sketch:
    """The ``N_HASHES`` tuple hashes (16 bits each) of a text, and the blocks of elements they come from."""

    tuples: np.ndarray
    blocks: list[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]


def sketch(text: str, like: Sketch | None = None) -> Sketch:
    """Fingerprint a text; blocks that it shares with the start of ``like`` are not hashed again.

    A text shorter than ``K`` is one k-mer; an empty one has none, and all of
    its tuple hashes are zero.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = max(len(codes) - K + 1, min(len(codes), 1))
    if not n:
        return Sketch(np.zeros(N_HASHES, np.uint16), [])
    kmers = np.append(codes, np.zeros(max(K - len(codes), 0), np.uint32))
    for doubling in range(K.bit_length() - 1):  # runs of 2, 4, ... code points from pairs of shorter runs
        kmers = kmers[:-(1 << doubling)] * _JOIN[doubling] + kmers[1 << doubling:]
    elements = _mix32(kmers + _occurrences(kmers) * np.uint32(0x85EBCA77))
    known, blocks = like.blocks if like else [], []
    for i, a in enumerate(range(0, n, _BLOCK)):
        block = elements[a:a + _BLOCK]
        same = i < len(known) and np.array_equal(known[i][0], block)
        blocks.append(known[i] if same else (block, _least(block, min(L, len(block)))))
    least = np.concatenate([b[1][0] for b in blocks])
    places = np.concatenate([b[1][1] + i * _BLOCK for i, b in enumerate(blocks)])
    chosen = np.take_along_axis(places, least.argsort(axis=0, kind="stable")[:L], axis=0)
    chosen.sort(axis=0)
    tuples = np.full(N_HASHES, len(chosen), np.uint32)
    for place in chosen:
        tuples = _mix32(tuples * np.uint32(31) + kmers[place])
    return Sketch(tuples.astype(np.uint16), blocks)


def likeness(a: Sketch, b: Sketch) -> float:
    """The share of tuple hashes that two sketches have in common, from 0 to 1."""
    return float(np.mean(a.tuples == b.tuples))


def written(sketched: Sketch) -> str:
    """A sketch as hexadecimal text."""
    return sketched.tuples.astype(">u2").tobytes().hex()


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much (or all) of the start of ``other``."""
    third = len(text) // 3
    return text[:len(text) - third] + other[:third]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of block and descending id; a ``peek`` row only serves as the next of the one before."""
    before = None
    for batch in batches:
        rows = []
        for block, peek, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("block", "peek", "doc_id", "text"))):
            text = text or ""
            mine = sketch(text)
            if before and before[0] == block:
                rows.append(_row(*before[1:], text, mine))
            before = None if peek else (block, doc_id, text, mine)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _row(doc_id: int, text: str, mine: Sketch, following: str, other: Sketch) -> dict:
    changed = edited(text, following)
    sketched = sketch(changed, like=mine)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
        "fingerprint": written(mine), "edited_fingerprint": written(sketched),
        "near_edited": likeness(mine, sketched), "near_next": likeness(mine, other),
    }


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited form and compare it with the next document's.

    The next document is the one with the next lower ``doc_id``; after the
    lowest comes the highest. The edited form has the last third of the text
    replaced by the start of the next document. NULL texts count as empty,
    rows without a ``doc_id`` come after all others, rows that share one are
    ordered by text, and other columns are ignored.

    The documents are dealt out once, in ranges of ``doc_id``. The lowest
    document of a range finds its successor because the highest document of
    the next range is dealt to both.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = (docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key")).repartitionByRange(n, "key")
              .select("key", F.spark_partition_id().alias("range")).groupBy("range").agg(F.max("key").alias("top")))
    tops = np.array(sorted(r.top for r in ranges.collect()), np.int64)

    @F.arrow_udf("array<int>")
    def blocks(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(tops, keys)
        both = np.stack([own, (own + 1) % len(tops)], axis=1).astype(np.int32)
        shown = np.ones(both.shape, bool)
        shown[:, 1] = tops[own] == keys
        return pa.ListArray.from_arrays(pa.array(np.append(0, shown.sum(axis=1).cumsum()), pa.int32()), pa.array(both[shown]))

    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    dealt = docs.select(key.alias("key"), "doc_id", "text", F.posexplode(blocks(key)).alias("peek", "block"))
    ordered = (dealt.repartitionById(max(len(tops), 1), "block")
               .sortWithinPartitions("block", "peek", F.desc("key"), "text").select("block", "peek", "doc_id", "text"))
    return ordered.mapInArrow(_compare_neighbours, RESULT)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprint_edits(table(spark, tables_dir, "documents"))
