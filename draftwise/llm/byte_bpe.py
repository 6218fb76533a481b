"""Byte-level BPE: texts to token ids and back, merging whole matrices of words at a time.

Distinct words are laid out in padded matrices by length. In each round every
row merges its leftmost pair of lowest rank, found through a hashed pair table,
and closes the gap; rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from draftwise.llm.arrays import PairTable, bounded_slices, list_parts, lists, text_buffer, word_chunks
from draftwise.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Words beyond this many bytes are merged one by one with a heap, since a matrix
# row costs the square of its length.
LONG_WORD = 256
SLICE_BYTES = 8 << 20
_ROWS = 1 << 14


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self.split = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.merges = PairTable(*zip(*pairs))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; null and empty texts have none."""
        chunks, codes, text_offsets = word_chunks(*text_buffer(texts))
        words = [self.split.findall(c) for c in chunks.cast(pa.string()).to_pylist()]
        coded = pa.array([w for ws in words for w in ws], pa.large_string()).dictionary_encode()
        ids = self._encode_words(*text_buffer(coded.dictionary)).take(coded.indices)
        values, offsets = list_parts(ids)
        ends = np.append(0, np.cumsum([len(ws) for ws in words], dtype=np.int64))
        values, offsets = list_parts(lists(values, offsets[ends]).take(pa.array(codes)))
        return lists(values, offsets[text_offsets])

    def decode(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts back to back, and the offsets between texts."""
        values, offsets = list_parts(ids)
        data, token_offsets = text_buffer(self.tokens.take(pa.array(values)))
        return data, token_offsets[offsets]

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        lengths = np.diff(offsets)
        widths = (lengths + 3) // 4 * 4
        ids = np.full(len(data), -1, np.int32)
        counts = np.zeros(len(lengths), np.int64)
        for width in np.unique(widths[lengths <= LONG_WORD]):
            same = np.flatnonzero(widths == width)
            for rows in np.split(same, range(_ROWS, len(same), _ROWS)):
                columns = np.arange(width)
                inside = columns < lengths[rows, None]
                at = np.where(inside, offsets[rows, None] + columns, 0)
                merged = self._merge(np.where(inside, self.byte_ids[data[at]], np.int32(-1)))
                kept = merged >= 0
                counts[rows] = kept.sum(1)
                ids[(offsets[rows, None] + columns)[kept]] = merged[kept]
        for row in np.flatnonzero(lengths > LONG_WORD):
            a, b = offsets[row], offsets[row + 1]
            merged = self._merge_long(self.byte_ids[data[a:b]].tolist())
            counts[row] = len(merged)
            ids[a : a + len(merged)] = merged
        return lists(ids[ids >= 0], np.append(0, np.cumsum(counts)))

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row until no pair is left; -1 pads the rows."""
        out = np.full(ids.shape, -1, np.int32)
        live, get = np.arange(len(ids)), self.merges.get
        ranks = get(ids[:, :-1], ids[:, 1:])
        while ranks.shape[1] and len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            open_ = best != PairTable.MISSING
            if not open_.all():
                out[live[~open_], : ids.shape[1]] = ids[~open_]
                live, ids, ranks, at, best = (x[open_] for x in (live, ids, ranks, at, best))
                if not len(live):
                    return out
            rows, width = np.arange(len(live)), ids.shape[1]
            ids[rows, at] = best  # a merged token's id is its rank
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(live), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, at] = False
            ranks = ranks[keep].reshape(len(live), width - 2)
            for side, has in ((at - 1, at > 0), (at, at < width - 2)):
                r, c = rows[has], side[has]
                ranks[r, c] = get(ids[r, c], ids[r, c + 1])
        out[live, : ids.shape[1]] = ids
        return out

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long word, in time that grows with n log n."""
        left, right = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        ranks = self.merges.get(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank != PairTable.MISSING]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], right[i] = rank, -1, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y >= 0:
                    new = int(self.merges.get(np.array([ids[x]]), np.array([ids[y]]))[0])
                    if new != PairTable.MISSING:
                        heapq.heappush(heap, (new, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def load(ranks_path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The codec of a rank file, built once in each Python process."""
    return ByteBpe(ranks_path, pattern)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids array<int>`` and ``n_tokens`` of every row of ``docs``, whatever else it holds.

    Null and empty texts have an empty list. Repeated rows are encoded each.
    """
    path = ranks_path or default_ranks()

    def encode(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                ids = load(path).encode(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), ids, ids.value_lengths().cast(pa.int64())], ["doc_id", "ids", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, n_tokens bigint")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes.

    ``ids_sha256`` covers the decimal ids joined by commas. Both digests of a
    null or empty text are those of no bytes.
    """
    path = ranks_path or default_ranks()

    def digests(batches):
        decimals = pa.array([b"%d," % i for i in range(len(load(path).tokens))], pa.large_binary())
        sha = lambda data, edges, end: [hashlib.sha256(data[a : max(a, b - end)]).hexdigest() for a, b in zip(edges, edges[1:])]
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                ids = load(path).encode(part.column("text"))
                values, offsets = list_parts(ids)
                printed, edges = text_buffer(decimals.take(pa.array(values)))
                decoded, ends = load(path).decode(ids)
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        pa.array(sha(printed, edges[offsets].tolist(), 1)),
                        pa.array(sha(decoded, ends.tolist(), 0)),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))
