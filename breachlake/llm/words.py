"""Words of many texts at once, as 64-bit hashes, for code that runs inside Spark tasks.

Texts arrive as Arrow columns. One pass of numpy over their UTF-8 bytes finds the
words and hashes them, so no Python object is made per word. Two different words share
a hash with a chance of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64

#: Texts are handled in groups of about so many bytes, which bounds the arrays made from them.
CHUNK_BYTES = 1 << 20


def _bytes_outside(*separators: range) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for codes in separators:
        inside[list(codes)] = False
    return inside


#: Words are runs of anything but white space (space, tab, line breaks, form feed).
SPACED_WORDS = _bytes_outside(range(0x20, 0x21), range(0x09, 0x0E))
#: Words are runs of ASCII letters and digits and of any character outside ASCII.
PLAIN_WORDS = _bytes_outside(range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BASE = 0x9E3779B97F4A7C15
#: A random-looking code for each byte value; in the second table A-Z have the codes of a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_FOLDED = BYTE_CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, U64), np.full(size, inverse, U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def hash_runs(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the runs ``codes[start:end]``, none of them empty; equal runs have equal hashes wherever they stand."""
    if not len(start):
        return np.zeros(0, U64)
    up, down = _powers(max(CHUNK_BYTES, 1 << (len(codes) - 1).bit_length()))
    codes = codes * up[: len(codes)]
    total = np.cumsum(codes, dtype=U64)
    runs = (total[end - 1] - total[start] + codes[start]) * down[start]
    return mix(runs + (end - start).astype(U64))


class Texts(NamedTuple):
    """Neighbouring texts of a column: their bytes, and where each starts and the last ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole texts of about ``chunk_bytes``; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Hashes of the words of some texts; text i has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Hash every word of the texts, A-Z as lower case. Words never cross from one text to the next."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        return Words(np.zeros(0, U64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = hash_runs(_FOLDED[data], start, end + 1)
    return Words(hashes, np.searchsorted(start, offsets))
