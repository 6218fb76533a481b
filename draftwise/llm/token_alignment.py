"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Where tokens of both end at the same byte, a group ends. Most tokens of one
tokenizer span the same bytes as one token of the other, so runs of such pairs
are skipped in steps that double, comparing the ends of both at a fixed shift
of their indexes; only around other groups is the shift worked out anew.

Texts are cut into words that neither tokenizer joins, and each distinct word of
a block of texts is tokenized and aligned once. How many documents link a pair
of tokens is counted over all blocks and returned to each block, never to a
single place.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from draftwise.llm import files
from draftwise.llm.arrays import bounded_slices, list_parts, lists, text_buffer
from draftwise.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece model that puts a space before each text (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        signs = _byte_signs()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            if all(sign in signs for sign in entry):
                self.a_bytes[i] = bytes(map(signs.get, entry))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words that each begin with a space."""
        a = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        return a, self.b.encode([word[1:] for word in words], num_threads=1)


@lru_cache(maxsize=2)
def load(byte_path: str, piece_path: str) -> TokenizerPair:
    """The pair of tokenizers, built once in each Python process."""
    return TokenizerPair(byte_path, piece_path)


def _run_length(a: list[int], i: int, b: list[int], j: int) -> int:
    """How many ends agree from ``a[i]`` and ``b[j]`` on, side by side."""
    length, step = 0, 1

    def agree() -> bool:
        x, y = i + length, j + length
        return x + step <= len(a) and a[x : x + step] == b[y : y + step]

    while agree():
        length, step = length + step, step * 2
    while step > 1:
        step //= 2
        if agree():
            length += step
    return length


def group_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before the end of every group.

    ``a`` and ``b`` are the ascending byte ends of both sides' tokens; their
    last ones are equal.
    """
    in_a, in_b, i, j = [], [], 0, 0
    while i < len(a):
        if run := _run_length(a, i, b, j):
            in_a.extend(range(i + 1, i + run + 1))
            in_b.extend(range(j + 1, j + run + 1))
            i, j = i + run, j + run
        if i < len(a):
            i, j = i + 1, j + 1
            while a[i - 1] != b[j - 1]:
                if a[i - 1] < b[j - 1]:
                    i += 1
                else:
                    j += 1
            in_a.append(i)
            in_b.append(j)
    return np.array(in_a, np.int64), np.array(in_b, np.int64)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words with the space before them, the code of each word in order, and the texts' offsets in those codes.

    A cut lies before a single space with other signs on both sides: the byte
    level tokenizer starts a word there, and no piece holds a space after another sign.
    """
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    data, offsets = text_buffer(spaced)
    opens = np.zeros(len(data), bool)
    sign = (data > 32) & (data < 127) | (data >= 0xC3) & (data != 0xE1) & (data != 0xE2) & (data != 0xE3)
    opens[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & (data[:-2] != 0x81) & sign[2:]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(opens)
    coded = _binary(data, np.append(begins, len(data))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(begins, offsets)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    edges = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, edges, pa.py_buffer(np.ascontiguousarray(data))])


class _Side:
    """Tokens of one tokenizer over many words."""

    def __init__(self, ids: list[list[int]], tokens: pa.Array):
        self.offsets = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.offsets[-1])
        data, ends = text_buffer(tokens.take(pa.array(self.ids)))
        self.ends, self.joined = ends[1:], _binary(data, ends[self.offsets])


class AlignedWords:
    """Groups and links of the distinct words of some texts; words that a tokenizer alters are not ``whole``."""

    def __init__(self, pair: TokenizerPair, words: pa.Array):
        both = pair.encode(words.cast(pa.large_string()).to_pylist())
        tokens = [pa.array(table, pa.large_binary()) for table in (pair.a_bytes, pair.b_bytes)]
        a, b = map(_Side, both, tokens)
        self.whole = np.logical_and(*(pc.equal(words, side.joined).to_numpy(zero_copy_only=False) for side in (a, b)))
        if not self.whole.all():
            a, b = (_Side([word if ok else [] for word, ok in zip(ids, self.whole)], table) for ids, table in zip(both, tokens))
        in_a, in_b = group_ends(a.ends.tolist(), b.ends.tolist())
        ends = np.union1d(a.ends, b.ends)  # two tokens overlap in one stretch between such ends
        edges = np.append(0, a.ends)[a.offsets]
        self.links = a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)]
        self.link_offsets = np.searchsorted(ends, edges, "right")
        self.counts = np.stack([np.diff(x) for x in (a.offsets, b.offsets, np.searchsorted(in_a, a.offsets, "right"), self.link_offsets)])
        self.printed = self._print(a, b, in_a, in_b)

    @staticmethod
    def _print(a: _Side, b: _Side, in_a: np.ndarray, in_b: np.ndarray) -> pa.Array:
        """Every word's groups as ``a1,a2|b1;``."""
        size = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
        decimals = pa.array([b"%d%c" % (i, sign) for sign in b",|;" for i in range(size)], pa.large_binary())
        codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
        ends_a, ends_b = a.ids.copy(), b.ids.copy()
        ends_a[in_a - 1] += size
        ends_b[in_b - 1] += 2 * size
        before_b = np.append(0, in_b)[np.searchsorted(in_a, np.arange(len(a.ids)), "right")]
        codes[np.arange(len(a.ids)) + before_b] = ends_a
        codes[np.arange(len(b.ids)) + in_a[np.searchsorted(in_b, np.arange(len(b.ids)), "right")]] = ends_b
        data, edges = text_buffer(decimals.take(pa.array(codes)))
        return _binary(data, edges[a.offsets + b.offsets])


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
_FOUND = pa.schema(
    [("block", pa.string()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in _NUMBERS), ("groups_sha256", pa.string())]
    + [(name, pa.list_(pa.int32())) for name in ("pairs", "times")]
    + [(name, pa.int32()) for name in ("pair", "a", "b", "docs")]
)
_DOCS = ["block", "doc_id", *_NUMBERS, "groups_sha256", "pairs", "times"]
_PAIRS = ["block", "pair", "a", "b", "docs"]
_ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


def _align_block(pair: TokenizerPair, docs: pa.RecordBatch) -> tuple[dict, dict]:
    """Rows of the block's documents, and of the distinct pairs that they link."""
    words, codes, offsets = _words(docs.column("text").cast(pa.large_string()))
    aligned, rows = AlignedWords(pair, words), docs.num_rows
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    altered = np.bincount(owner[~aligned.whole[codes]], minlength=rows) > 0
    codes, owner = codes[~altered[owner]], owner[~altered[owner]]
    counts = [np.bincount(owner, n[codes], rows).astype(np.int64) for n in aligned.counts]
    printed, edges = text_buffer(aligned.printed.take(pa.array(codes)))
    edges = edges[np.searchsorted(owner, np.arange(rows + 1))].tolist()
    digests = [hashlib.sha256(printed[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])]

    distinct, links = np.unique(aligned.links, return_inverse=True)
    once, repeats = np.unique(owner * len(words) + codes, return_counts=True)
    links, ends = list_parts(lists(links, aligned.link_offsets).take(pa.array(once % max(len(words), 1))))
    lengths = np.diff(ends)
    keys = np.repeat(once // max(len(words), 1), lengths) * len(distinct) + links
    keys, at = np.unique(keys, return_inverse=True)
    times = np.bincount(at, np.repeat(repeats, lengths), len(keys)).astype(np.int32)
    linked = (keys % max(len(distinct), 1)).astype(np.int32)
    ends = np.searchsorted(keys, np.arange(rows + 1) * len(distinct))
    in_docs = np.bincount(linked, minlength=len(distinct))
    used = np.flatnonzero(in_docs)
    found = [docs.column("doc_id"), *counts, digests, lists(linked, ends), lists(times, ends)]
    return dict(zip(_DOCS[1:], found)), dict(
        zip(_PAIRS[1:], (used, distinct[used] >> 32, distinct[used] & 0xFFFFFFFF, in_docs[used]))
    )


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` under both tokenizers.

    ``n_best`` counts the links whose pair of ids stands in as many documents as
    any pair with the same A id, and ``count_sum`` adds up the documents of all
    links. Null and empty texts, and texts that the tokens of either side do not
    give back, have no tokens: their numbers are 0 and their digest is empty.
    Repeated rows count as documents of their own; other columns are left out.
    Long texts are aligned whole.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_path or os.path.join(folder, BYTE_FILE), piece_path or os.path.join(folder, PIECE_FILE)
    spark = docs.sparkSession

    def find(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", BLOCK_BYTES):
                block = uuid.uuid4().hex
                for columns in _align_block(load(*paths), part):
                    rows = len(next(iter(columns.values())))
                    columns["block"] = [block] * rows
                    values = (pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _FOUND)
                    yield pa.record_batch(list(values), schema=_FOUND)

    found = files.written(docs.select("doc_id", "text").mapInArrow(find, from_arrow_schema(_FOUND)), files.new_folder(spark, "alignment"))
    pairs = found.where("pair is not null").select(_PAIRS)
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    counted = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "pair", "count", "best")

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        count = np.zeros(1 + pc.max(pairs["pair"]).as_py() if len(pairs) else 1, np.int64)
        best = np.zeros(len(count), np.int64)
        count[pairs["pair"].to_numpy()] = pairs["count"].to_numpy()
        best[pairs["pair"].to_numpy()] = pairs["best"].to_numpy()
        linked, ends = list_parts(texts["pairs"].combine_chunks())
        times, _ = list_parts(texts["times"].combine_chunks())
        sums = [np.append(0, np.cumsum(x[linked] * times))[ends] for x in (best, count)]
        texts = texts.append_column("n_best", pa.array(np.diff(sums[0]))).append_column("count_sum", pa.array(np.diff(sums[1])))
        return texts.select([name.split()[0] for name in _ALIGNED.split(", ")])

    texts = found.where("pair is null").select(_DOCS)
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(add_up, _ALIGNED)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How both tokenizers cut every document, and how common its links are."""
    return align(read_table(spark, data_dir, "documents"))
