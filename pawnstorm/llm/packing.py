"""Packing of token pieces into training sequences of a fixed length.

How often each piece length occurs fits into one small histogram, whatever the
size of the corpus. The packing is planned on that histogram: patterns of one
to three lengths that fill a sequence exactly are fitted to it by non-negative
least squares, their repeat counts are rounded, and what is left is packed best
fit first, longest pieces first. Spark then looks up each piece's place by its
length and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.storage import Scratch, kept_in_worker, table
from pawnstorm.llm.text_arrays import chunks

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"  # drops white space, so words can be encoded one by one
END_OF_TEXT = 0
ROUNDS = 20  # of the least-squares fit; more of them leave too few small pieces to fill the gaps

#: A group of equal sequences: (length, copies in each sequence) in order, and how many sequences.
Group = tuple[tuple[tuple[int, int], ...], int]


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c from ``lengths`` that fill ``capacity``; 0 stands for no piece."""
    known = np.zeros(capacity + 1, bool)
    known[lengths] = known[0] = True
    a, b = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    fits[fits] = known[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]])


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Non-negative repeats of ``patterns`` whose lengths come closest to ``histogram`` in least squares.

    Coordinate descent: each round takes the exact best step for those patterns
    that gain more than every other pattern with a length in common.
    """
    a, b, c = patterns
    repeats = np.zeros(patterns.shape[1])
    left = histogram.astype(float)
    left[0] = 0
    size = 1.0 + (b > 0) + (c > 0) + 2 * ((a == b) + ((b == c) & (c > 0))) + 2 * ((a == b) & (b == c))
    for _ in range(rounds):
        slope = left[a] + left[b] + left[c]
        step = np.maximum(-repeats, slope / size)
        gain = step * (2 * slope - step * size)
        worth = np.flatnonzero(gain > 1e-3)
        if not len(worth):
            break
        worth = worth[np.argsort(gain[worth], kind="stable")]
        rank, best = np.arange(1, len(worth) + 1), np.zeros(len(left), np.int64)
        for part in (a, b, c):
            np.maximum.at(best, part[worth], rank)
        best[0] = 0
        taken = worth[np.logical_and.reduce([(best[p[worth]] == rank) | (p[worth] == 0) for p in (a, b, c)])]
        repeats[taken] += step[taken]
        for part in (a, b, c):
            np.subtract.at(left, part[taken], step[taken])
        left[0] = 0
    return repeats


def pack_best_fit(histogram: np.ndarray, capacity: int) -> list[Group]:
    """Pack all pieces of ``histogram``, longest first, each into the fullest sequence that has room.

    Equal sequences are handled as one group, so the work does not grow with the counts.
    """
    open_: dict[int, list[Group]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(room: int, group: Group) -> None:
        if not open_[room]:
            bisect.insort(rooms, room)
        open_[room].append(group)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                put(capacity, ((), -(-count // each)))
                continue
            room = rooms[at]
            held, sequences = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = room // length
            full = min(sequences, count // each)
            if full:
                put(room - each * length, ((*held, (length, each)), full))
                count -= full * each
                sequences -= full
            if sequences and count:
                put(room - count * length, ((*held, (length, count)), 1))
                count, sequences = 0, sequences - 1
            if sequences:
                put(room, (held, sequences))
    return [group for groups in open_.values() for group in groups]


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Group]:
    """Groups of equal sequences that hold each piece of ``histogram`` (counts by length) once."""
    left = histogram.astype(np.int64).copy()
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    repeats = np.rint(fit_repeats(left, patterns)).astype(np.int64)
    groups: list[Group] = []
    for i in sorted(np.flatnonzero(repeats).tolist(), key=lambda i: -repeats[i]):
        lengths, copies = np.unique(patterns[:, i][patterns[:, i] > 0], return_counts=True)
        times = min(int(repeats[i]), int((left[lengths] // copies).min()))
        if times > 0:
            left[lengths] -= times * copies
            groups.append((tuple(zip(lengths.tolist(), copies.tolist())), times))
    return groups + pack_best_fit(left, capacity)


@dataclass
class Places:
    """Where the pieces of each length go: sorted runs of piece numbers, one for each group that takes them."""

    keys: np.ndarray  # length and first piece number
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @staticmethod
    def key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length.astype(np.int64) << 44) + number

    @classmethod
    def of(cls, groups: list[Group]) -> Places:
        rows, used, sequence = [], defaultdict(int), 0
        for held, sequences in groups:
            offset = 0
            for length, copies in held:
                rows.append((length, used[length], copies, sequence, offset))
                used[length] += copies * sequences
                offset += copies * length
            sequence += sequences
        length, first, copies, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return cls(cls.key(length, first), first, copies, sequences, offsets)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces, given their lengths and their numbers among pieces of that length."""
        at = np.searchsorted(self.keys, self.key(length, number), side="right") - 1
        row, copy = np.divmod(number - self.first[at], self.copies[at])
        return self.sequence[at] + row, self.offset[at] + copy * length


PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence) to every row of ``pieces``.

    ``length`` says how long a piece is, from 1 to ``capacity``; other lengths
    and NULL get no place (NULL). Pieces of one sequence lie side by side from
    offset 0. Columns of the two names are replaced, all others kept. The
    driver gets one count for each length, and the tasks a plan whose size
    depends on ``capacity`` alone.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in PLACE.names]
    length = F.col("length").cast("long")
    rows = pieces.select(F.struct(*kept).alias("row"), F.when(length.between(1, capacity), length).alias("size"))
    numbered = T.StructType([*rows.schema.fields, T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            size = batch.column("size").fill_null(0).to_numpy()
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=capacity + 1)
            nth = np.empty(len(size), np.int64)
            nth[order] = np.arange(len(size)) - np.repeat(np.cumsum(counts) - counts, counts)
            nth += seen[size]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(size), task, np.int32)), pa.array(nth)], numbered.names)

    scratch = Scratch(spark, "packing")
    # Saved first: pieces that Python makes would else need two Python workers for each task at once.
    rows = scratch.save(scratch.save(rows).mapInArrow(number, numbered))
    counts = scratch.save(rows.filter("size IS NOT NULL").groupBy("size", "task").agg(F.count("*").alias("n")))
    histogram = np.zeros(capacity + 1, np.int64)
    for size, n in counts.groupBy("size").agg(F.sum("n")).collect():  # one row for each length
        histogram[size] = n
    places = spark.sparkContext.broadcast(vars(Places.of(plan_sequences(histogram, capacity))))

    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    @F.arrow_udf(PLACE)
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        found = np.zeros((2, len(size)), np.int64)
        placed = number.is_valid().to_numpy(zero_copy_only=False)
        if placed.any():
            found[:, placed] = Places(**places.value).find(size.drop_null().to_numpy(), number.drop_null().to_numpy())
        return pa.StructArray.from_arrays([pa.array(f, mask=~placed) for f in found], PLACE.names)

    return (rows.join(starts, ["size", "task"], "left")
            .select("row", place("size", F.col("start") + F.col("nth")).alias("place")).select("row.*", "place.*"))


#: Letters of one word that normalising only lower-cases, then signs other than ' that are split off as one run.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")


class WordEncoder:
    """Token ids, as bytes, of single words under a tokenizer that drops white space and marks ends of words.

    Plain words are encoded many at a time and told apart by the mark; all
    others go through the whole tokenizer one by one.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer)
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))}
        mark = self.whole.model.end_of_word_suffix
        self.ends = np.array([self.whole.id_to_token(i).endswith(mark) for i in range(self.whole.get_vocab_size())])
        self.marks = {"": b""}  # ids of runs of punctuation
        self.known: dict[bytes, bytes] = {}

    def one_by_one(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, ids) of each word."""
        parts = [(w, PLAIN_WORD.fullmatch(w.decode())) for w in words]
        odd = [w for w, plain in parts if not plain]
        yield from zip(odd, self.one_by_one([w.decode() for w in odd]))
        parts = [(w, *plain.groups()) for w, plain in parts if plain]
        new = list({p for _, _, p in parts}.difference(self.marks))
        self.marks.update(zip(new, self.one_by_one(new)))
        lines = [" ".join([letters for _, letters, _ in parts[i:i + 500]]).translate(self.letters) for i in range(0, len(parts), 500)]
        ids = np.array([i for e in self.plain.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], np.uint32)
        stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist() if len(ids) else []
        data = ids.tobytes()
        for (word, _, punctuation), a, b in zip(parts, [0, *stops], stops):
            yield word, data[a:b] + self.marks[punctuation]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT,
                 remember: int = 300_000) -> DataFrame:
    """Encode each document's ``text``, add the token ``end``, and cut longer results at every ``capacity`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` file that suits
    ``WordEncoder``: each distinct word is encoded once and up to ``remember``
    words are remembered. One row per piece: the columns of
    ``docs`` without ``text``, then ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (the tokens as
    little-endian 32-bit integers). NULL texts count as empty and give one
    piece, the end. Columns of these names are replaced.
    """
    added = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
             T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("text", *(a.name for a in added))]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words {crc32(shared.value.encode())}", lambda: WordEncoder(shared.value))
        known, last = encoder.known, array("I", [end]).tobytes()
        for batch in chunks(batches, "_text"):
            rows, numbers, ids = [], [], []
            texts = [(text or b"").split() for text in batch.column("_text").to_pylist()]  # at ASCII white space only
            if len(known) > remember:
                known.clear()
            known.update(encoder.encode(list(set().union(*texts).difference(known))))
            for row, words in enumerate(texts):
                tokens = b"".join(map(known.__getitem__, words)) + last
                cuts = range(0, len(tokens), 4 * capacity)
                rows.extend([row] * len(cuts))
                numbers.extend(range(len(cuts)))
                ids.extend(tokens[at:at + 4 * capacity] for at in cuts)
            number = np.array(numbers, np.int64)
            length = np.array([len(i) // 4 for i in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(rows, pa.int32())) for i in range(len(kept))), pa.array(number.astype(np.int32)),
                 pa.array(number * capacity), pa.array(length), pa.array(ids, pa.binary())],
                [f.name for f in (*kept, *added)])

    return (docs.select(*(f.name for f in kept), F.col("text").cast("string").cast("binary").alias("_text"))
            .mapInArrow(cut, T.StructType([*kept, *added])))


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its tokens."""
    pieces = token_pieces(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
