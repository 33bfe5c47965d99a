"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow batch.

A word is a run of bytes other than ASCII white space. Words and word
shingles are identified by 64-bit hashes, equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 18

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x + _STEP).astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(256, dtype=np.uint64))
_BYTE[_IS_SPACE] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            powers = np.ones((2, max(n, CHUNK_BYTES)), np.uint64)
            powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
            self.up, self.down = np.cumprod(powers, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of some texts in order: byte range, text number and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def per_text(self, n: int) -> np.ndarray:
        """How many words each of the ``n`` texts has."""
        return np.bincount(self.text, minlength=n)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column without copying them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of whole rows with about ``most`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        full, alone = np.cumsum(sizes) // most, sizes > most
        edges = [0, *(np.flatnonzero(np.diff(full) | alone[1:] | alone[:-1]) + 1), len(sizes)] if len(sizes) else []
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def words_of(texts: Texts, lower: bool = True) -> Words:
    """Find and hash the words of ``texts``; ``lower`` makes A-Z equal to a-z."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = inside & edge[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & edge[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(bounds, starts, side="right") - 1
    if not len(starts):
        return Words(starts, ends, text, np.empty(0, np.uint64))
    up, down = _powers.upto(len(data))
    terms = (_BYTE_LOWER if lower else _BYTE)[data]
    terms *= up
    return Words(starts, ends, text, mix(np.add.reduceat(terms, starts) * down[starts]))


def shingles_of(words: Words, n_texts: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each.

    A text of one to ``size - 1`` words has one shingle, of all its words.
    """
    count = words.per_text(n_texts)
    first = np.concatenate([[0], np.cumsum(count)])
    hashes = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    left = first[words.text + 1] - np.arange(n)  # words from here to the end of the text
    factor = 1
    for i in range(size):
        factor = factor * _BASE % (1 << 64)
        total += np.where(left > i, hashes[i:i + n], np.uint64(0)) * np.uint64(factor)
    whole = (left >= size) | ((count[words.text] < size) & (left == count[words.text]))
    return mix(total[whole]), words.text[whole]


def pieces(texts: Texts, most: int, overlap: int = 0) -> Iterator[Texts]:
    """Cut one long text after white space into pieces of at most ``most`` bytes.

    A piece begins ``overlap`` words before the end of the one before. Only a
    word of about ``most`` bytes is itself cut.
    """
    data, a = texts.data, 0
    while a < len(data):
        part = data[a:a + most]
        if a + most < len(data):
            spaces = np.flatnonzero(_IS_SPACE[part[len(part) // 2:]])
            part = part[:len(part) // 2 + spaces[-1] + 1] if len(spaces) else part
        yield Texts(part, np.array([0, len(part)]))
        if a + len(part) == len(data):
            return
        back = np.flatnonzero(~_IS_SPACE[part[1:]] & _IS_SPACE[part[:-1]]) + 1
        a += int(back[-overlap]) if overlap and len(back) > 2 * overlap else len(part)
