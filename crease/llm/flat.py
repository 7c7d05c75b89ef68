"""Text columns as flat numpy arrays.

An Arrow text column is one byte buffer plus offsets.  The helpers here cut
such a column into chunks of whole texts and find words, lines and spans in a
chunk with a few array passes, so no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# The bytes that end a word: tab, line feed, vertical tab, form feed, carriage
# return and space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = _inverses = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(1 << int(n).bit_length(), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def inverse_powers(n: int) -> np.ndarray:
    """The factors that undo the first ``n`` powers of the hash base."""
    global _inverses
    if len(_inverses) < n:
        grown = np.full(1 << int(n).bit_length(), np.uint64(pow(int(_BASE), -1, 2**64)), np.uint64)
        grown[0] = 1
        _inverses = np.multiply.accumulate(grown)
    return _inverses[:n]


@dataclass
class Chunk:
    """Whole texts laid end to end: text ``k`` is ``data[offsets[k]:offsets[k+1]]``
    and comes from row ``first + k`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, k: int) -> str:
        return self.data[self.offsets[k]:self.offsets[k + 1]].tobytes().decode("utf-8", "replace")


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text or binary column into runs of whole values of about ``limit``
    bytes (a longer value gets a chunk of its own).  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Chunk(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of non-space bytes, never across texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends


@lru_cache(maxsize=1)
def code_values() -> np.ndarray:
    """A 64-bit value for every code point."""
    codes = np.arange(0x110000)
    return BYTE_VALUES[codes & 255] + BYTE_VALUES[codes >> 8 & 255] * np.uint64(3) + BYTE_VALUES[codes >> 16] * np.uint64(5)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes (or code points); equal content gives
    equal hashes, and an empty span has hash 0.

    A span's hash is the difference of two running sums, moved to the front.
    """
    mixed = (BYTE_VALUES if values.dtype == np.uint8 else code_values())[values]
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed * powers(len(values)), out=total[1:])
    lengths = ends - starts
    hashes = scramble((total[ends] - total[starts]) * inverse_powers(len(total))[starts] + lengths.astype(np.uint64))
    return np.where(lengths > 0, hashes, np.uint64(0))


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, laid end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """An Arrow binary or string column from bytes laid end to end."""
    large = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return large.cast(kind)
