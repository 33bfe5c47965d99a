"""SentencePiece models run by the ``tokenizers`` library.

A SentencePiece model file is a protobuf message. Its pieces, scores and
normaliser settings are read here and rebuilt as a ``tokenizers`` pipeline,
which encodes batches of texts on several threads. ``sentencepiece`` itself
serves as the judge: every text's tokens are compared with its own.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.llm.storage import table
from pawnstorm.llm.text_arrays import chunks

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")  # with the spaces before it
PLAIN_WORD = re.compile(f"{SPACE}[^{SPACE}\\x00-\\x1f]+")  # line breaks have no piece of their own
WORD_ALONE = re.compile(f"{SPACE}*[^{SPACE}]+(?:{SPACE}\\Z)?|{SPACE}+")  # the same, but never one last space by itself

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # kinds of pieces
UNIGRAM, BPE = 1, 2  # kinds of models


@dataclass
class PieceModel:
    """What a SentencePiece model file says about its pieces and its normaliser."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        if wire not in (1, 2, 5):
            raise ValueError("not a SentencePiece model file")
        size = varint() if wire == 2 else 8 if wire == 1 else 4
        yield number, message[at:at + size]
        at += size


def read_model(content: bytes) -> PieceModel:
    """Read a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(content):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.add_prefix, model.squeeze_spaces, model.escape_spaces = (bool(spec.get(i, 1)) for i in (3, 4, 5))
    return model


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """The joins that a BPE model allows, best first: a piece's score says when its parts are joined."""
    order = {p: (-score, i) for i, (p, score, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    joins = ((order[p], (p[:i], p[i:])) for p in order for i in range(1, len(p)) if p[:i] in order and p[i:] in order)
    return [pair for _, pair in sorted(joins, key=lambda j: (j[0], order[j[1][0]][1], order[j[1][1]][1]))]


def build_tokenizer(model: PieceModel):
    """A ``tokenizers`` pipeline with the model's normaliser, vocabulary, scores and byte fallback."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.kind == BPE:
        core = models.BPE(
            {p: i for i, (p, _, _) in enumerate(model.pieces)}, merges(model), fuse_unk=True, byte_fallback=model.byte_fallback,
            unk_token=None if unknown is None else model.pieces[unknown][0])
    elif model.kind == UNIGRAM:
        core = models.Unigram([(p, score) for p, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"SentencePiece models of kind {model.kind} are not supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE if model.escape_spaces else " ")] if model.add_prefix else []
    steps += [normalizers.Replace(" ", SPACE)] if model.escape_spaces else []
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(SPACE in p.lstrip(SPACE) for p, _, _ in model.pieces):
        # No piece spans the end of a word, so words can be encoded one by one and remembered.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD.pattern), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class Encoder:
    """Encodes texts and compares every result with ``sentencepiece``.

    Where no piece spans words, each distinct word is encoded and compared
    once and then remembered, up to ``REMEMBERED`` words.
    """

    REMEMBERED = 200_000
    LINE = 200  # words encoded at once

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words = Tokenizer(self.tokenizer.model)  # for words that are already normalised
        self.lines = Tokenizer(self.tokenizer.model)  # for many of those at once
        self.lines.pre_tokenizer = pre_tokenizers.Split(Regex(PLAIN_WORD.pattern), "isolated")
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.judge = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = read_model(model)
        self.begins = np.array([name.startswith(SPACE) for name in self.names])
        self.spelled = np.array([kind in (NORMAL, USER_DEFINED) for _, _, kind in spec.pieces])  # as in the text
        self.by_word = self.tokenizer.pre_tokenizer is not None and not (spec.charsmap or spec.squeeze_spaces) and spec.add_prefix and spec.escape_spaces
        self.known: dict[str, bytes] = {}
        self.differ: set[str] = set()
        self.lossy: set[str] = set()

    def whole(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """(token ids as 32-bit integers, same as sentencepiece, decoded to the same text) of each text."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        same = [a == b for a, b in zip(ids, self.judge.encode(texts, num_threads=1))]
        back = [a == b for a, b in zip(self.tokenizer.decode_batch(ids, skip_special_tokens=False), texts)]
        return [array("i", i).tobytes() for i in ids], same, back

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """As ``whole``, word by word where that gives the same."""
        if not self.by_word:
            return self.whole(texts)
        words = [WORD_ALONE.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.REMEMBERED:
            self.known, self.differ, self.lossy = {}, set(), set()
        new = list(set().union(*words).difference(self.known))
        plain = [w for w in new if PLAIN_WORD.fullmatch(w)]
        self.learn_one_by_one([w for w in new if not PLAIN_WORD.fullmatch(w)])
        for i in range(0, len(plain), self.LINE):
            self.learn_line(plain[i:i + self.LINE])
        return ([b"".join(map(self.known.__getitem__, ws)) for ws in words],
                [not self.differ or self.differ.isdisjoint(ws) for ws in words],
                [SPACE not in t and (not self.lossy or self.lossy.isdisjoint(ws)) for t, ws in zip(texts, words)])

    def learn_line(self, words: list[str]) -> None:
        """Encode plain words as one text; one by one if any is not spelled by pieces or ``sentencepiece`` differs."""
        ids = np.array(self.lines.encode("".join(words), add_special_tokens=False).ids, np.int32)
        starts = np.flatnonzero(self.begins[ids])
        if (len(starts) != len(words) or not self.spelled[ids].all()
                or ids.tolist() != self.judge.encode(" ".join([w[1:] for w in words]), num_threads=1)):
            return self.learn_one_by_one(words)
        data, edges = ids.tobytes(), (4 * np.append(starts, len(ids))).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, edges, edges[1:]))

    def learn_one_by_one(self, new: list[str]) -> None:
        ids = [e.ids for e in self.words.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, (array("i", i).tobytes() for i in ids)))
        spoken = [w[1:].replace(SPACE, " ") for w in new]
        self.differ.update(w for w, a, b in zip(new, ids, self.judge.encode(spoken, num_threads=1)) if a != b)
        unclear = [k for k, (w, i) in enumerate(zip(new, ids)) if "".join(map(self.names.__getitem__, i)) != w]  # bytes
        read = self.tokenizer.decode_batch([ids[k] for k in unclear], skip_special_tokens=False)
        self.lossy.update(new[k] for k, text in zip(unclear, read) if text != spoken[k])


ENCODED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("same_as_sentencepiece", T.BooleanType()),
    T.StructField("round_trip", T.BooleanType()),
])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Add the tokens of ``text`` to every row of ``docs``.

    ``token_ids`` holds the piece numbers without begin or end marks, and
    ``n_tokens`` how many there are. ``same_as_sentencepiece`` tells whether
    ``sentencepiece`` gives the same ones, ``round_trip`` whether they decode
    to the text again (a text that holds the model's own space mark does not).
    NULL texts count as empty and have no tokens. Columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((build_tokenizer(read_model(model)).to_str(), model))
    kept = [f for f in docs.schema.fields if f.name.lower() not in (*ENCODED.names, "n_tokens")]
    text = "text"
    while text in docs.columns:
        text += "_"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for chunk in chunks(batches, text):
            ids, same, back = encoder.encode([t or "" for t in chunk.column(text).to_pylist()])
            sizes = np.array([len(i) // 4 for i in ids], np.int32)
            ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(sizes, dtype=np.int32)])
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = [*chunk.columns[:len(kept)], pa.array(sizes), tokens, pa.array(same, pa.bool_()), pa.array(back, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in result])

    result = T.StructType([*kept, T.StructField("n_tokens", T.IntegerType()), *ENCODED.fields])
    return docs.select(*(f.name for f in kept), F.col("text").cast("string").alias(text)).mapInArrow(encoded, result)


def model_file(path: str | None = None) -> bytes:
    """The content of a model file, by default ``MODEL_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, compared with those of ``sentencepiece``."""
    return encode_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), model_file()).drop("text")
