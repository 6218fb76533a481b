"""Array helpers: texts as one byte buffer, word chunks, hashed lookups, groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk may begin at a space only if the next byte cannot start a white-space
# character: printable ASCII, or a lead byte of no Unicode space.
_OPENS_WORD = np.zeros(256, bool)
_OPENS_WORD[0x21:0x7F] = True
_OPENS_WORD[0xC3:0xE1] = True
_OPENS_WORD[0xE4:] = True

_ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, and whole rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and the offsets between texts; null counts as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_chunks(
    data: np.ndarray, offsets: np.ndarray, whole_runs: bool = False, marks: bytes = b""
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before each space that opens a word, or with ``whole_runs`` before each run of spaces.

    Returns the distinct chunks, the code of every chunk in reading order, and
    the offsets of the texts in those codes. A tokenizer that never joins text
    across such a cut gives the same tokens for the chunks as for the whole
    text. The first way suits patterns that give a word its last space, the
    second models that may join all spaces of a run (or the mark U+2581 for one).
    ``marks`` are ASCII signs that never join an ASCII letter or digit before them.
    """
    opens = np.zeros(len(data), bool)
    if len(data):
        if whole_runs:
            opens[1:] = (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
        else:
            opens[:-1] = (data[:-1] == 32) & _OPENS_WORD[data[1:]]
        if marks:
            table = np.zeros(256, bool)
            table[list(marks)] = True
            opens[1:] |= table[data[1:]] & _ALPHANUMERIC[data[:-1]]
        filled = np.diff(offsets) > 0
        opens[offsets[1:][filled] - 1] = False
        opens[offsets[:-1][filled]] = True
    begins = np.flatnonzero(opens)
    edges = np.append(begins, len(data)).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    )
    coded = chunks.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(begins, offsets)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def list_parts(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and offsets of a list column; null counts as an empty list."""
    lengths = pc.fill_null(pc.list_value_length(array), 0).to_numpy(zero_copy_only=False)
    return array.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lengths, dtype=np.int64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class PairTable:
    """Hash table from pairs of small non-negative integers to integers, read with whole arrays."""

    MISSING = np.int32(2**31 - 1)

    def __init__(self, left, right, value):
        keys = np.asarray(left, np.int64) << 24 | np.asarray(right, np.int64)
        value = np.asarray(value, np.int32)
        bits = max(10, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, self.MISSING, np.int32)
        slots, rest = self._slots(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slots[rest]] == -1]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], value[placed]
            rest = np.setdiff1d(rest, placed, assume_unique=True)
            slots[rest] = slots[rest] + 1 & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of every pair, or ``MISSING``; negative members are in no pair."""
        keys = left.astype(np.int64) << 24 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        values = np.where(found == keys, self.values[slots], self.MISSING)
        rest = np.nonzero((found != keys) & (found != -1) & (keys >= 0))
        slots, keys = slots[rest], keys[rest]
        while len(slots):
            slots = slots + 1 & self.mask
            found = self.keys[slots]
            hit = found == keys
            values[tuple(r[hit] for r in rest)] = self.values[slots[hit]]
            on = ~hit & (found != -1)
            slots, keys, rest = slots[on], keys[on], tuple(r[on] for r in rest)
        return values
