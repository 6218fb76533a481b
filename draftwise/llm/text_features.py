"""Hashed n-gram counts of whole texts, computed over one byte buffer for many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from draftwise.llm.arrays import mixed, text_buffer

# Bytes by kind of character: letters (and all bytes beyond ASCII), capitals,
# digits, white space as 0, and every other sign as itself.
_KINDS = np.array(
    [
        0 if chr(b).isspace() and b < 128 else
        ord("a") if b >= 128 or chr(b).islower() else
        ord("A") if chr(b).isupper() else
        ord("0") if chr(b).isdigit() else b or 1
        for b in range(256)
    ],
    np.uint8,
)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _counts(owner: np.ndarray, hashed: np.ndarray, rows: int, width: int) -> np.ndarray:
    bins = owner * width + (hashed >> np.uint64(64 - width.bit_length() + 1)).astype(np.int64)
    return np.bincount(bins, minlength=rows * width).reshape(rows, width)


def letter_ngrams(texts: pa.Array, width: int, sizes: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """Counts of byte n-grams, ASCII letters in lower case, in ``width`` (a power of two) bins per text."""
    data, offsets = text_buffer(texts)
    rows = len(offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    lower = LOWER[data].astype(np.uint64)
    total, gram = np.zeros((rows, width), np.int64), np.zeros(len(data), np.uint64)
    for n in range(1, max(sizes) + 1):
        gram = gram[: len(data) - n + 1] << np.uint64(8) | lower[n - 1 :]
        if n in sizes:
            whole = room[: len(gram)] >= n
            total += _counts(owner[: len(gram)][whole], (gram[whole] + np.uint64(n << 32)) * POWERS[0], rows, width)
    return total


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per word (run without white space), a hash of its shape, and the texts' offsets in the words.

    The shape is the sequence of kinds of character, each run of a kind once.
    """
    kinds = _KINDS[data]
    inside = kinds > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    text_offsets = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), text_offsets

    def hashes(keep: np.ndarray, values: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(keep)
        edges = np.searchsorted(at, starts)
        place = np.arange(len(at)) - np.repeat(edges, np.diff(np.append(edges, len(at))))
        return mixed(np.add.reduceat(values[at].astype(np.uint64) * POWERS[place & 63], edges))

    changes = begins.copy()
    changes[1:] |= inside[1:] & (kinds[1:] != kinds[:-1])
    return hashes(inside, data), hashes(changes, kinds), text_offsets


def shape_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of n-grams of one to three word shapes in ``width`` bins per text, and the texts' words.

    A word equal to the one before it has a shape of its own, so repetition shows.
    """
    words, shapes, offsets = word_hashes(*text_buffer(texts))
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(rows), sizes)
    room = np.repeat(offsets[1:], sizes) - np.arange(len(words))
    first = room == sizes[owner]
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & ~first[1:]
    signs = np.where(again, shapes * np.uint64(3) + np.uint64(1), shapes)
    total, gram = np.zeros((rows, width), np.int64), np.zeros(len(words), np.uint64)
    for n in (1, 2, 3):
        gram = mixed(gram[: len(words) - n + 1] + signs[n - 1 :] * POWERS[n])
        whole = room[: len(gram)] >= n
        total += _counts(owner[: len(gram)][whole], gram[whole], rows, width)
    return total, sizes
