"""Token-id files with random access to any token.

Ids are split into chunks of eight bits. The first level holds the low chunk of
every id; a bitmap marks the ids that go on in the next level, and a directory
of ranks says where. Any token is read with one look at each level, without
decoding a block.

A file is a row of segments, each with its documents' ids and offsets:
``magic, documents, tokens, levels`` as little-endian 64-bit integers, the
document ids, the document offsets, then per level its length, its chunks, its
bitmap and its directory.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftwise.llm import files
from draftwise.llm.arrays import bounded_slices, list_parts, lists, text_buffer, word_chunks
from draftwise.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAGIC = 0x31434144
RANK_EVERY = 512
SLICE_BYTES = 8 << 20


class DirectCodes:
    """A sequence of non-negative integers under 2**32 with access by position."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> DirectCodes:
        levels, rest = [], values.astype(np.uint32)
        while True:
            more = rest > 0xFF
            bits = np.zeros(-(-len(rest) // RANK_EVERY) * RANK_EVERY, bool)
            bits[: len(rest)] = more
            ranks = np.append(0, np.cumsum(bits.reshape(-1, RANK_EVERY).sum(1)))[:-1]
            levels.append((rest.astype(np.uint8), np.packbits(bits, bitorder="little"), ranks.astype(np.uint32)))
            if not more.any():
                return cls(levels)
            rest = rest[more] >> np.uint32(8)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The values at any positions, in their order."""
        positions = np.asarray(positions, np.int64)
        values, rows = np.zeros(len(positions), np.uint32), np.arange(len(positions))
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            values[rows] |= chunks[positions].astype(np.uint32) << np.uint32(8 * depth)
            goes_on = bitmap[positions >> 3] >> (positions & 7).astype(np.uint8) & 1 == 1
            rows, positions = rows[goes_on], positions[goes_on]
            if not len(rows):
                break
            block = positions // RANK_EVERY
            words = bitmap.view("<u8").reshape(-1, RANK_EVERY // 64)[block]
            inside = positions % RANK_EVERY
            full = np.arange(RANK_EVERY // 64) < inside[:, None] // 64
            before = (np.bitwise_count(words) * full).sum(1, dtype=np.int64)
            last = words[np.arange(len(rows)), inside // 64] & ((np.uint64(1) << (inside % 64).astype(np.uint64)) - np.uint64(1))
            positions = ranks[block] + before + np.bitwise_count(last)
        return values

    def all(self) -> np.ndarray:
        """Every value, level by level."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            higher, values = values, chunks.astype(np.uint32)
            goes_on = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
            values[goes_on] |= higher << np.uint32(8)
        return values


def write_segment(out, doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> None:
    codes = DirectCodes.of(ids)
    out.write(np.array([MAGIC, len(doc_ids), len(ids), len(codes.levels)], "<i8").tobytes())
    out.write(doc_ids.astype("<i8").tobytes() + offsets.astype("<i8").tobytes())
    for chunks, bitmap, ranks in codes.levels:
        out.write(np.array([len(chunks)], "<i8").tobytes())
        for part in (chunks, bitmap, ranks.astype("<u4")):
            out.write(part.tobytes())


def read_segments(source):
    """Yield the document ids, the document offsets and the codes of each segment of a file."""
    take = lambda count, kind: np.frombuffer(source.read(count * np.dtype(kind).itemsize), kind)
    while len(head := take(4, "<i8")):
        if head[0] != MAGIC:
            raise ValueError("not a token file")
        doc_ids, offsets, levels = take(head[1], "<i8"), take(head[1] + 1, "<i8"), []
        for _ in range(head[3]):
            n = int(take(1, "<i8")[0])
            blocks = -(-n // RANK_EVERY)
            levels.append((take(n, "u1"), take(blocks * RANK_EVERY // 8, "u1"), take(blocks, "<u4")))
        yield doc_ids, offsets, DirectCodes(levels)


class WordIds:
    """Ids of texts by a tokenizer that drops white space, each distinct word looked up once.

    Words stay known up to ``KEPT_WORDS``; then the memory starts anew.
    """

    KEPT_WORDS = 400_000
    MARKS = b".,!?;:*#$%&"  # signs that the tokenizer parts from a letter before them
    _APART, _AT_ONCE = "\x01", 1000

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        (self.apart,) = self._encode([self._APART])[0]
        self._forget()

    def _forget(self) -> None:
        self.known, self.values, self.ends = {}, array("i"), array("q", [0])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        odd = {i for i, t in enumerate(texts) if self._APART in t}
        alone = dict(zip(sorted(odd), self._encode([texts[i] for i in sorted(odd)])))
        plain = [t for i, t in enumerate(texts) if i not in odd]
        groups = [plain[i : i + self._AT_ONCE] for i in range(0, len(plain), self._AT_ONCE)]
        joined = self._encode([f" {self._APART} ".join([*group, ""]) for group in groups])
        ids = np.array([i for group in joined for i in group], np.int32)
        cuts = np.flatnonzero(ids == self.apart)
        lengths = np.diff(cuts, prepend=-1) - 1
        if odd:
            mine = iter(np.split(ids[ids != self.apart], np.cumsum(lengths)[:-1]) if plain else [])
            found = [np.array(alone[i], np.int32) if i in odd else next(mine) for i in range(len(texts))]
            ids, lengths = np.concatenate(found), np.array([len(f) for f in found])
        else:
            ids = ids[ids != self.apart]
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words))))
        self.values.frombytes(ids.tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(lengths, dtype=np.int64)).tobytes())

    def of(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of every text with the end id after them."""
        data, text_offsets = text_buffer(texts)
        lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        words, codes, offsets = word_chunks(data if _has_special(data) else lower, text_offsets, marks=self.MARKS)
        words = words.to_pylist()
        if len(self.known) > self.KEPT_WORDS:
            self._forget()
        self._learn([w for w in words if w not in self.known])
        table = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ends = np.frombuffer(self.ends, np.int64)
        values = np.append(np.frombuffer(self.values, np.int32), np.int32(end_id))
        known = lists(values, np.append(ends, len(values)))
        codes = np.insert(table[codes], offsets[1:], len(ends) - 1)
        values, edges = list_parts(known.take(pa.array(codes)))
        return lists(values, edges[offsets + np.arange(len(offsets))])


def _has_special(data: np.ndarray) -> bool:
    """Whether a text may hold a special token, whose letter case counts."""
    return bool(((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any())


@lru_cache(maxsize=2)
def load(tokenizer_path: str) -> WordIds:
    return WordIds(tokenizer_path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order; returns the list of files.

    Null and empty texts hold the end id alone. Rows of null ``doc_id`` come
    first, under the smallest 64-bit id. The list has ``part``, ``path`` and ``tokens``.
    """
    path = tokenizer_path or default_tokenizer()

    def write(batches):
        name, out, total = None, None, 0
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                if out is None:
                    name, out = files.create(folder, ".tokens")
                ids, offsets = list_parts(load(path).of(part.column("text"), end_id))
                write_segment(out, part.column("doc_id").to_numpy(), offsets, ids)
                total += len(ids)
        if out is not None:
            out.close()
            order = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": order, "path": name, "tokens": total}])

    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63)).cast("bigint")).alias("doc_id"), "text")
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return files.written(ordered.mapInArrow(write, "part bigint, path string, tokens bigint"), f"{folder}/list")


def read_token_files(listed: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` from the files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with files.open_file(row["path"]) as source:
                    for doc_ids, offsets, codes in read_segments(source):
                        ids = memoryview(codes.all().astype("<u4")).cast("B")
                        edges = (4 * offsets).tolist()
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
                        columns = [doc_ids, start + offsets[:-1], np.diff(offsets), np.array(sums, np.int64)]
                        yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += len(codes)

    return placed.repartition(max(1, listed.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, then report each document as read from them."""
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, files.new_folder(spark, "token-files")))
