"""Cut archive files into games while they are read, a block at a time.

A file is decompressed in steps (zstd, known by its first bytes) and its text
is cut at starts of games into blocks, so a task holds one block however
large the file is. Only a brace that is never closed holds text back, up to
the next brace.

The functions run inside tasks and are shipped to executors by value, so they
work whether or not the package is installed there.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONDITION = T.StructType([T.StructField("complete", T.BooleanType()), T.StructField("valid_utf8", T.BooleanType())])
ZSTD_MAGIC = bytes.fromhex("28B52FFD")
STEP_BYTES = 1 << 16
BLOCK_BYTES = 1 << 18

# A game starts at a tag line that follows a line that is not a tag line: a
# blank line or movetext. A line that ends in '"]' is a tag line.
GAME_START = re.compile(rb'(?<!"\]\n)^(?=[ \t]*+\[[A-Za-z0-9][A-Za-z0-9_+#=:-]*+[ \t]+")', re.MULTILINE)
TAG_TAIL = re.compile(rb'"\][ \t]++\n')
# A brace comment with a line that starts like a tag, which would look like a new game.
COMMENTED_TAG = re.compile(rb'\{[^}]*?\n[ \t]*+\[')
# What a reader meets from left to right: tag lines, ';' comments and '%' lines to the end of their
# line, and brace comments to the first '}'. Only in this order is each brace taken for what it is.
# A brace with a new game and another brace before the first '}' was never closed.
TAG_LINE_OR_COMMENT = re.compile(rb'(^[ \t]*+\[[^\n]*+$)|;[^\n]*+|^%[^\n]*+|\{[^{}]*+\}'
                                 rb'|\{(?:[^}\n]++|\n(?![ \t]*+\n[ \t]*+\[))*+\}', re.MULTILINE)


def decoded(source: BinaryIO) -> Iterator[bytes | None]:
    """The text of a file in steps; a last None tells that a zstd stream is damaged or cut short."""
    data = source.read(STEP_BYTES)
    if not data.startswith(ZSTD_MAGIC):
        while data:
            yield data
            data = source.read(STEP_BYTES)
        return
    import zstandard

    while True:  # once for each frame
        while len(data) < len(ZSTD_MAGIC) and (more := source.read(STEP_BYTES)):
            data += more
        if not data.startswith(ZSTD_MAGIC):
            return
        frame = zstandard.ZstdDecompressor().decompressobj()
        while not frame.eof:
            try:
                text = frame.decompress(data) if data else None
            except zstandard.ZstdError:
                text = None
            yield text
            if text is None:
                return
            data = frame.unused_data if frame.eof else source.read(STEP_BYTES)


def _last_start(text: bytes) -> int:
    """Where the last game of ``text`` starts that no open brace may reach into; 0 if there is none."""
    starts = [m.start() for m in GAME_START.finditer(text)]
    while starts:
        brace = text.rfind(b"{", 0, starts[-1])
        if brace <= text.rfind(b"}", max(brace, 0), starts[-1]) or brace < 0:
            return starts[-1]
        while starts and starts[-1] > brace:
            starts.pop()
    return 0


def _games(text: bytes) -> list[bytes]:
    """The games of a block; blank stretches are none."""
    if COMMENTED_TAG.search(text):
        text = TAG_LINE_OR_COMMENT.sub(lambda m: m[1] or b" ", text)
    return [game.rstrip() for game in GAME_START.split(text) if game.strip()]


def _lines(parts: list[bytes]) -> bytes:
    """The joined text with LF line ends and no blanks behind tags."""
    return TAG_TAIL.sub(b'"]\n', b"".join(parts).replace(b"\r\n", b"\n"))


def game_blocks(source: BinaryIO, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The games of a file in order, those of about ``size`` bytes at a time, with LF line ends."""
    goal, first = size, True
    parts: list[bytes] = []
    waiting = 0
    for data in filter(None, decoded(source)):
        parts.append(data)
        waiting += len(data)
        if waiting < goal or data.endswith(b"\r"):
            continue
        held = _lines(parts)
        if first:
            held, first = held.removeprefix(codecs.BOM_UTF8), False
        cut = _last_start(held)
        if cut:
            yield _games(held[:cut])
        parts = [held[cut:]]
        waiting = len(parts[0])
        goal = size + 2 * waiting  # a long game is not searched again at every step
    held = _lines(parts)
    yield _games(held.removeprefix(codecs.BOM_UTF8) if first else held)


def numbered(blocks: Iterator[list[bytes]], keep: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """One batch for each block: the single row ``keep``, game_no from 1 and record."""
    before = 0
    for games in blocks:
        repeated = [column.take(pa.array([0] * len(games), pa.int32())) for column in keep.columns]
        numbers = pa.array(range(before + 1, before + len(games) + 1), pa.int32())
        before += len(games)
        yield pa.RecordBatch.from_arrays([*repeated, numbers, pa.array(games, pa.binary())],
                                         [*keep.schema.names, "game_no", "record"])


def games_of_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The games of files whose bytes are in a last column; all columns before it are kept."""
    for batch in batches:
        kept = batch.select(range(batch.num_columns - 1))
        for i, content in enumerate(batch.column(batch.num_columns - 1)):
            data = pa.py_buffer(b"") if content.as_buffer() is None else content.as_buffer()
            yield from numbered(game_blocks(pa.BufferReader(data)), kept.slice(i, 1))


def condition(content: bytes | None) -> tuple[bool, bool]:
    """Whether a file's stream is complete, and whether its text is valid UTF-8."""
    check, valid = codecs.getincrementaldecoder("utf-8")(), True
    complete = True
    for data in decoded(io.BytesIO(content or b"")):
        complete = complete and data is not None
        if valid:
            try:
                check.decode(data or b"", final=False)
            except UnicodeDecodeError:
                valid = False
    return complete, valid and not check.getstate()[0]


@F.arrow_udf(CONDITION)
def file_condition(contents: pa.Array) -> pa.Array:
    """Whether each file's stream is complete and its text valid UTF-8, found without holding the text."""
    found = [condition(content.as_py()) for content in contents]
    return pa.array([{"complete": c, "valid_utf8": v} for c, v in found],
                    pa.struct([("complete", pa.bool_()), ("valid_utf8", pa.bool_())]))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
