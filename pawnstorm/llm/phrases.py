"""Collocations: phrases whose words occur together more often than apart.

Every run of up to four words is counted exactly. A shard of the corpus becomes
a weighted acyclic automaton over words: sorted runs are added one after the
other, equal beginnings share their states, and each run carries its count. The
automata are cut into ranges of beginnings, one task unites those of a range,
and the count of a phrase is the sum of the weights of all runs that begin with
it. Phrases are then composed with the counts of their parts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.storage import Scratch, table
from pawnstorm.llm.text_arrays import CHUNK_BYTES, Texts, chunks, mix, texts_of, words_of

WORDS = 4  # of the longest phrase
LEAST = 30  # occurrences of a phrase
TOP = 2000  # phrases of each language
UNKNOWN_LANGUAGE = "und"
COVERED_PERCENT = 80  # of a phrase's occurrences, from which on a longer phrase replaces it

SHARD_BYTES = 6 << 20  # of text that one automaton covers
RANGE_BYTES = 4 << 20  # of text whose runs one range holds, about
SAMPLE_BYTES = 20_000  # of text for each range, from which the ranges' edges are taken
MOST_SAMPLED = 64 << 20  # bytes in all
BLOBS = 32  # automata handed on at once

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[list(b".,;:!?\n\x0b\x0c\r")] = 10  # ends a piece
_CLEAN[9] = 32


def runs(texts: Texts, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """The run of words that begins at each word: (vocabulary, runs, words, languages).

    ``vocabulary`` holds the hash of each distinct word of a language in rising
    order, after a 0 for "no word"; ``runs`` holds places in it, one column for
    each word. ``language`` holds a hash for each text.
    """
    clean = Texts(_CLEAN[texts.data], texts.bounds)
    hashes, starts, ends, of, piece = (np.concatenate(x) for x in zip(*_words_and_pieces(clean)))
    n = len(starts)
    hashes = np.maximum(mix(hashes ^ language[of]), np.uint64(1))
    vocabulary, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    place = (place + 1).astype(np.int32)
    spelled = [clean.data[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    found = np.zeros((n, WORDS), np.int32)
    for i in range(WORDS):
        found[:n - i, i] = np.where(piece[i:] == piece[:n - i], place[i:], 0)
    return np.concatenate([np.zeros(1, np.uint64), vocabulary]), found, spelled, of[first]


def _words_and_pieces(clean: Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, start, end, text, piece) of the words, for a few texts at a time; the number of the piece rises with every break."""
    full = clean.bounds[1:] // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), clean.n]
    breaks = 0
    for a, b in zip(edges, edges[1:]):
        begin = clean.bounds[a]
        texts = Texts(clean.data[begin:clean.bounds[b]], clean.bounds[a:b + 1] - begin)
        words = words_of(texts, lower=False)
        before = np.cumsum(np.append(False, texts.data == 10)) + breaks
        yield words.hashes, words.starts + begin, words.ends + begin, words.text + a, before[words.starts] + words.text + a
        breaks = before[-1]


def united(found: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in rising order with the sums of their weights; places are below ``size``."""
    head, tail = (found[:, i].astype(np.int64) * size + found[:, i + 1] for i in (0, 2))
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    new = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])[:len(head)])
    return found[order[new]], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def beginnings(found: np.ndarray) -> list[np.ndarray]:
    """For runs in rising order: where a new beginning of one, two, ... words starts."""
    changed = np.zeros(len(found), bool)
    changed[:1] = True
    starts = []
    for i in range(WORDS):
        changed[1:] |= found[1:, i] != found[:-1, i]
        starts.append(np.flatnonzero(changed))
    return starts


def _small(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after how many those are."""
    kind = np.min_scalar_type(int(numbers.max()))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _numbers(small: bytes) -> np.ndarray:
    """The numbers that ``_small`` wrote."""
    return np.frombuffer(small, f"u{small[0]}", offset=1)


def to_bytes(found: np.ndarray, weights: np.ndarray, words: list[bytes], languages: np.ndarray) -> bytes:
    """An automaton of runs in rising order: for each depth the arcs' words and the states they leave from."""
    used, place = np.unique(found, return_inverse=True)
    place, used = place.reshape(found.shape) + (used[0] > 0), used[used > 0] - 1
    starts = beginnings(found)
    parts = [b"\n".join([words[i] for i in used.tolist()]), languages[used].astype(np.uint32).tobytes()]
    for i, at in enumerate(starts):
        leaves = np.diff(np.searchsorted(at, [*starts[i - 1], len(found)])) if i else np.array([len(at)])
        parts += [_small(place[at, i]), _small(leaves)]
    parts.append(_small(weights))
    return struct.pack(f"<{len(parts)}Q", *map(len, parts)) + b"".join(parts)


def from_bytes(blob: bytes) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """(runs, weights, words, languages) of an automaton that ``to_bytes`` wrote."""
    count = 3 + 2 * WORDS
    sizes = struct.unpack_from(f"<{count}Q", blob)
    ends = np.cumsum([8 * count, *sizes]).tolist()
    words, languages, *levels, weights = (bytes(blob[a:b]) for a, b in zip(ends, ends[1:]))
    found: list[np.ndarray] = []
    for i in range(WORDS):
        labels, leaves = map(_numbers, levels[2 * i:2 * i + 2])
        found = [np.repeat(column, leaves) for column in found] + [labels]
    return np.stack(found, 1), _numbers(weights), words, np.frombuffer(languages, np.uint32)


def edges_in(vocabulary: np.ndarray, found: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where each of ``edges`` (runs as hashes, rising) falls among runs in rising order."""
    place = np.searchsorted(vocabulary, edges)
    exact = vocabulary[np.minimum(place, len(vocabulary) - 1)] == edges
    at = []
    for places, same in zip(place.tolist(), exact.tolist()):
        low, high = 0, len(found)
        for i in range(WORDS):
            column = found[low:high, i]
            if not same[i]:
                low += int(np.searchsorted(column, places[i]))
                break
            low, high = low + int(np.searchsorted(column, places[i])), low + int(np.searchsorted(column, places[i], side="right"))
        at.append(low)
    return np.array(at, np.int64)


def language_hashes(names: list[str]) -> np.ndarray:
    return words_of(Texts(*_joined([n.encode().hex().encode() or b"-" for n in names])), lower=False).hashes


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(words), np.uint8)
    return data, np.array([0, len(data)])


def batch_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray, list[str]]:
    """``runs`` of a batch with the columns text and lang, the languages as places in a list of names."""
    coded = batch.column("lang").dictionary_encode()
    names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    vocabulary, found, words, text = runs(texts_of(batch.column("text")), language_hashes(names)[code])
    return vocabulary, found, words, code[text], names


def range_edges(texts: DataFrame, size: int) -> np.ndarray:
    """Runs, as hashes, that cut all runs into ranges of about ``RANGE_BYTES`` of text; taken from a bounded sample."""
    ranges = -(-size // RANGE_BYTES)
    if ranges < 2:
        return np.empty((0, WORDS), np.uint64)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=SHARD_BYTES):
            vocabulary, found, *_ = batch_runs(batch)
            yield pa.RecordBatch.from_arrays([pa.array([vocabulary[found].tobytes()])], ["runs"])

    share = min(1.0, ranges * SAMPLE_BYTES / size, MOST_SAMPLED / size)
    rows = texts.sample(share, 7).mapInArrow(hashes, "runs binary").collect()
    sample = np.frombuffer(b"".join(r[0] for r in rows), np.uint64).reshape(-1, WORDS)
    sample = sample[np.lexsort(sample.T[::-1])]
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges], axis=0) if len(sample) else sample


COUNTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()),
                        T.StructField("words", T.IntegerType()), T.StructField("n", T.LongType())])


def unite(automata: pa.Table, least: int) -> pa.Table:
    """The phrases, as ``COUNTED``, of all automata of one range.

    Phrases below ``least`` are left out, except the first and the last, which may go on in the ranges beside this one.
    """
    names = sorted(set(n for ns in automata["languages"].to_pylist() for n in ns))
    place_of, by_name = {n: i for i, n in enumerate(names)}, language_hashes(names)
    read, hashes, where, spelled = [], [], [], []
    for blob, known in zip(automata["automaton"], automata["languages"].to_pylist()):
        found, weights, words, languages = from_bytes(blob.as_buffer())
        language = np.array([place_of[n] for n in known], np.int32)[languages]
        own = words_of(Texts(*_joined([words])), lower=False).hashes
        hashes.append(np.maximum(mix(own ^ by_name[language]), np.uint64(1)))
        spelled.append(words)
        where.append(language)
        read.append((found, weights))
    ends = np.cumsum([0, *map(len, hashes)])
    vocabulary, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    hashes.clear()
    language, size = np.concatenate(where)[first], len(vocabulary) + 1
    place = (place + 1).astype(np.int32)
    found, weights, at = np.empty((sum(len(f) for f, _ in read), WORDS), np.int32), np.concatenate([w for _, w in read]).astype(np.int64), 0
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        part, read[i] = read[i][0], None
        found[at:at + len(part)] = np.append(np.int32(0), place[a:b])[part]
        at += len(part)
    found, weights = united(found, weights, size)

    totals = np.bincount(language[found[:, 0] - 1], weights, len(names))
    rows = [(names[i], None, 0, int(n)) for i, n in enumerate(totals) if n]
    frequent = []
    for i, at in enumerate(beginnings(found)):
        sums = np.add.reduceat(weights, at)
        keep = sums >= least
        keep[[0, -1]] = True
        keep &= found[at, i] > 0
        frequent.append((found[at[keep], :i + 1], sums[keep]))
    spelling = {}
    used = np.unique(np.concatenate([runs.ravel() for runs, _ in frequent]))
    blobs = np.searchsorted(ends, first[used - 1], side="right") - 1
    for blob in np.unique(blobs).tolist():
        words, own = spelled[blob].split(b"\n"), used[blobs == blob]
        spelling.update(zip(own.tolist(), (words[i] for i in (first[own - 1] - ends[blob]).tolist())))
    for i, (runs, sums) in enumerate(frequent, 1):
        rows += [(names[language[run[0] - 1]], b" ".join([spelling[w] for w in run]).decode(), i, n) for run, n in zip(runs.tolist(), sums.tolist())]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                COUNTED.names)


def phrase_counts(docs: DataFrame, scratch: Scratch, least: int = LEAST) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to four words that occur ``least`` times or more in a language.

    The row with no phrase and 0 words counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    edges = docs.sparkSession.sparkContext.broadcast(range_edges(texts, size))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=SHARD_BYTES):
            vocabulary, found, words, languages, names = batch_runs(batch)
            found, weights = united(found, np.ones(len(found), np.int64), len(vocabulary))
            cuts = [0, *edges_in(vocabulary, found, edges.value).tolist(), len(found)]
            used = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            for at in range(0, len(used), BLOBS):
                some = used[at:at + BLOBS]
                blobs = [to_bytes(found[a:b], weights[a:b], words, languages) for _, a, b in some]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in some], pa.int32()), pa.array(blobs, pa.binary()),
                                                  pa.array([names] * len(some), pa.list_(pa.string()))], ["range", "automaton", "languages"])

    shards = texts.mapInArrow(build, "range int, automaton binary, languages array<string>")
    found = shards.groupBy("range").applyInArrow(lambda automata: unite(automata, least), COUNTED)
    return scratch.save(found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0)))


def _part(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of two to four words of each ``lang`` that hold together best.

    ``text`` is cut into pieces at punctuation and line ends, A-Z counts as a-z,
    and words end at spaces and tabs. A phrase that occurs ``a`` times scores
    2,000,000 * a / (l + r), rounded down, where ``l`` and ``r`` count the two
    parts of its weakest cut. Phrases that mostly occur inside a longer one are
    left out. ``n`` counts all words of the language. NULL texts count as
    empty, a NULL language as ``und``. Ties go to the more frequent phrase, then
    by its bytes.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    counts = phrase_counts(docs, scratch, least)
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    parts = counts.filter("words BETWEEN 1 AND 3")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("before"),
                       _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("after"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l")), ["lang", "before"])
            .join(parts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r")), ["lang", "after"])
            .withColumn("score", F.expr("CAST(CAST(a AS DECIMAL(19, 0)) * 2000000 AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.filter("words > 2").select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    inside = longer.groupBy("lang", _part(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("covered"))
    alone = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("covered").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * COVERED_PERCENT, F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.filter("words = 0").select("lang", "n")
    return (alone.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the whole documents table."""
    return collocations(table(spark, tables_dir, "documents").select("text", "lang"))
