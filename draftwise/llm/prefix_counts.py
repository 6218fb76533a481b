"""Exact token counts at every prefix of a text, by dynamic programming over its characters.

Each prefix ends in exactly one token that byte-pair merging would leave
standing next to the last token of the shorter prefix before it. Following
those tokens gives the count at every prefix in one pass, so truncation and
budget questions need no further encoding.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.arrays import PairTable, bounded_slices, list_parts, lists, text_buffer, word_chunks
from draftwise.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SLICE_BYTES = 8 << 20
_ROWS = 1 << 14


class PrefixCounter:
    """Counts by the merge order of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        ids = [i for i in range(model.get_piece_size()) if not special(i)]
        ids.sort(key=lambda i: -model.get_score(i))
        pieces = [model.id_to_piece(i) for i in ids]
        order = {piece: rank for rank, piece in enumerate(pieces)}
        splits = {
            rank: [(order[p[:i]], order[p[i:]]) for i in range(1, len(p)) if p[:i] in order and p[i:] in order]
            for rank, p in enumerate(pieces)
        }
        self._joined = {pair: rank for rank, pairs in splits.items() for pair in pairs}
        # ``made`` is when a piece comes into being: characters are there from the start.
        self.made = np.array([-1 if len(p) == 1 else rank for rank, p in enumerate(pieces)], np.int32)
        self.left = np.arange(len(pieces), dtype=np.int32)
        self.right = self.left.copy()
        reachable = self.made < 0
        for rank, pairs in splits.items():
            for a, b in pairs:
                if reachable[a] and reachable[b] and self._stand(a, b, rank):
                    self.left[rank], self.right[rank], reachable[rank] = a, b, True
                    break
        self.joined = PairTable(*zip(*((a, b, rank) for (a, b), rank in self._joined.items())))
        self._grow_tree([p for p, ok in zip(pieces, reachable) if ok], order)

    def _grow_tree(self, pieces: list[str], order: dict[str, int]) -> None:
        nodes, ends, steps = {"": 0}, [-1], []
        for piece in sorted(pieces):
            for i in range(1, len(piece) + 1):
                if piece[:i] not in nodes:
                    nodes[piece[:i]] = len(nodes)
                    ends.append(-1)
                    steps.append((nodes[piece[: i - 1]], ord(piece[i - 1]), nodes[piece[:i]]))
            ends[nodes[piece]] = order[piece]
        self.steps, self.ends = PairTable(*zip(*steps)), np.array(ends, np.int32)
        self.longest = max(map(len, pieces))

    def _stand(self, a: int, b: int, before: int) -> bool:
        """Whether no merge of rank under ``before`` joins text across the edge of two pieces."""
        while True:
            if self._joined.get((a, b), before) < before:
                return False
            if self.made[a] < 0 and self.made[b] < 0:
                return True
            if self.made[a] > self.made[b]:
                before, a = self.made[a], self.right[a]
            else:
                before, b = self.made[b] + 1, self.left[b]

    def _all_stand(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stand`` for arrays of finished pieces; a negative piece joins with nothing."""
        ok = np.ones(len(a), bool)
        rows = np.flatnonzero(a >= 0)
        a, b = a[rows], b[rows]
        before = np.full(len(rows), PairTable.MISSING, np.int32)
        while len(rows):
            joined = self.joined.get(a, b) < before
            ok[rows[joined]] = False
            on = ~joined & ((self.made[a] >= 0) | (self.made[b] >= 0))
            rows, a, b = rows[on], a[on], b[on]
            undo_a = self.made[a] > self.made[b]
            before = np.where(undo_a, self.made[a], self.made[b] + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return ok

    def _counts(self, chars: np.ndarray) -> np.ndarray:
        """Token counts at every prefix of each row of code points; 0 pads the rows."""
        n, width = chars.shape
        last = np.full((n, width + 1), -1, np.int32)
        counts = np.zeros((n, width + 1), np.int32)
        for start in range(width):
            rows = np.arange(n)
            nodes = np.zeros(n, np.int64)
            for end in range(start + 1, min(start + self.longest, width) + 1):
                nodes = self.steps.get(nodes, chars[rows, end - 1])
                on = nodes != PairTable.MISSING
                if end == start + 1:  # a character outside the vocabulary becomes its bytes
                    out = rows[~on]
                    code = chars[out, start]
                    counts[out, end] = counts[out, start] + 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                rows, nodes = rows[on], nodes[on]
                if not len(rows):
                    break
                piece = self.ends[nodes]
                there = piece >= 0
                r, piece = rows[there], piece[there]
                ok = self._all_stand(last[r, start], piece)
                last[r[ok], end] = piece[ok]
                counts[r[ok], end] = counts[r[ok], start] + 1
        return counts[:, 1:]

    def _word_counts(self, words: pa.Array) -> pa.ListArray:
        """Counts at every prefix of each word, its leading space included."""
        text = pc.replace_substring(words.cast(pa.large_string()), " ", "▁")
        lengths = pc.utf8_length(text).to_numpy()
        chars = np.frombuffer(text_buffer(text)[0].tobytes().decode().encode("utf-32-le"), np.int32)
        offsets = np.append(0, np.cumsum(lengths))
        counts = np.zeros(len(chars), np.int32)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for rows in np.split(same, range(_ROWS, len(same), _ROWS)):
                at = offsets[rows, None] + np.arange(length)
                counts[at] = self._counts(chars[at])
        return lists(counts, offsets)

    def _words(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, none), none, space), texts, none)
        words, codes, offsets = word_chunks(*text_buffer(spaced), whole_runs=True)
        return self._word_counts(words), codes, offsets

    def totals(self, texts: pa.Array) -> np.ndarray:
        """The token count of every text; null counts as empty."""
        words, codes, offsets = self._words(texts)
        counts, ends = list_parts(words)
        sums = np.append(0, np.cumsum(counts[ends[1:] - 1][codes], dtype=np.int64))
        return np.diff(sums[offsets])

    def prefixes(self, texts: pa.Array) -> pa.ListArray:
        """For every text the token counts of its first one, two, ... characters."""
        words, codes, offsets = self._words(texts)
        totals, ends = list_parts(words)
        sums = np.append(0, np.cumsum(totals[ends[1:] - 1][codes], dtype=np.int64))
        counts, edges = list_parts(words.take(pa.array(codes)))
        before = sums[:-1] - np.repeat(sums[offsets[:-1]], np.diff(offsets))
        counts = counts + np.repeat(before, np.diff(edges))
        # The space put before the text is no character of it.
        own = np.ones(len(counts), bool)
        own[edges[offsets[:-1][np.diff(offsets) > 0]]] = False
        lengths = np.maximum(np.diff(edges[offsets]) - 1, 0)
        return lists(counts[own].astype(np.int32), np.append(0, np.cumsum(lengths)))


@lru_cache(maxsize=2)
def load(model_path: str) -> PrefixCounter:
    """The counter of a model file, built once in each Python process."""
    return PrefixCounter(model_path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def prefix_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``counts``: tokens of the first one, two, ... characters of its text.

    Null and empty texts have an empty list.
    """
    path = model_path or default_model()

    def count(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                yield pa.record_batch([part.column("doc_id"), load(path).prefixes(part.column("text"))], ["doc_id", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, counts array<int>")


def longest_prefix(counts, budget: int):
    """Column: how many characters of a text fit into ``budget`` tokens, from its prefix counts.

    It is the longest prefix within the budget, since a longer prefix can need
    fewer tokens than a shorter one.
    """
    fits = F.transform(counts, lambda c, i: F.when(c <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_totals(docs: DataFrame, model_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, of every row of ``docs``.

    Null and empty texts have no bytes and no tokens.
    """
    path = model_path or default_model()

    def count(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                text = part.column("text")
                totals = load(path).totals(text)
                size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
                yield pa.record_batch(
                    [part.column("doc_id"), size, pa.array(totals), pa.array(totals > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_totals(read_table(spark, data_dir, "documents"))
