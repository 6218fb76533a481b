"""Texts with similar word n-grams: Bayesian pruning of candidates, then an exact Jaccard check.

Texts that share a band of MinHash values are compared on more and more of
their values. A pair is dropped once it has almost no chance of reaching the
threshold; the sets of all others are compared in full.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import files
from draftwise.llm.arrays import bounded_slices, mixed, text_buffer
from draftwise.llm.links import components, fresh_pairs, report, roots, tiled, whole_tiles
from draftwise.llm.text_features import LOWER, POWERS, word_hashes
from draftwise.sources.tables import read_table

WORDS = 5
LEAST_JACCARD = 0.8
BANDS, BAND_VALUES = 20, 3  # misses a pair at the threshold once in two million
STEP = 15  # MinHash values compared before pairs are judged again
TOLERANCE = 1e-6  # chance of reaching the threshold under which a pair is dropped
SLICE_BYTES = 2 << 20

_FACTORS = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
FOUND = "a bigint, b bigint, links bigint"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, ASCII letters in lower case, and the texts' offsets in them.

    A text of fewer words is one run; a text without words has none.
    """
    data, offsets = text_buffer(texts)
    words, _, offsets = word_hashes(LOWER[data], offsets)
    sizes = np.diff(offsets)
    rest = np.repeat(offsets[1:], sizes) - np.arange(len(words))
    gram = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        there = np.flatnonzero(rest > i)
        gram[there] = mixed(gram[there] + words[there + i] * POWERS[i])
    first = np.arange(len(words)) == np.repeat(offsets[:-1], sizes)
    kept = (rest >= WORDS) | first
    return gram[kept], np.append(0, np.cumsum(kept))[offsets]


def sketches(docs: DataFrame) -> DataFrame:
    """Per text a hash of its words in order (``id``, null without words), MinHash values and bands."""

    def sketch(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                grams, offsets = shingles(part.column("text"))
                full = np.flatnonzero(np.diff(offsets))
                starts = offsets[:-1][full]
                place = np.arange(len(grams)) - np.repeat(starts, np.diff(offsets)[full])
                least = np.zeros((len(full), len(_FACTORS)), np.uint64)
                ids = np.zeros(part.num_rows, np.int64)
                if len(full):
                    ids[full] = mixed(np.add.reduceat(grams * mixed(place + 1), starts)).view(np.int64)
                    for i, factor in enumerate(_FACTORS):
                        least[:, i] = np.minimum.reduceat(grams * factor, starts)
                bands = np.zeros((len(full), BANDS), np.uint64)
                for i in range(BAND_VALUES):
                    bands = mixed(bands + least[:, i::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
                values, keys = [None] * part.num_rows, [None] * part.num_rows
                short = mixed(least).astype(np.uint8)
                for i, row in enumerate(full.tolist()):
                    values[row], keys[row] = short[i].tobytes(), bands[i].view(np.int64)
                columns = [
                    part.column("doc_id"), part.column("text_key"),
                    pa.array(ids, mask=np.diff(offsets) == 0), pa.array(values, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["doc_id", "text_key", "id", "minhash", "bands"])

    kinds = "doc_id bigint, text_key bigint, id bigint, minhash binary, bands array<bigint>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sketch, kinds)


def least_matches(compared: int, least: float = LEAST_JACCARD, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values of ``compared`` that leave a pair a chance of ``tolerance`` to reach ``least``.

    With every similarity alike likely beforehand, that chance after ``m``
    matches is a binomial sum.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * least**m * (1 - least) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def surviving(values: np.ndarray, pairs: np.ndarray, least: float) -> np.ndarray:
    """The pairs (a matrix) that keep their chance while more MinHash values are compared."""
    a, b = np.nonzero(np.triu(pairs))
    same = np.zeros(len(a), np.int64)
    for start in range(0, values.shape[1], STEP):
        same += (values[a, start : start + STEP] == values[b, start : start + STEP]).sum(1)
        on = same >= least_matches(min(start + STEP, values.shape[1]), least)
        a, b, same = a[on], b[on], same[on]
    kept = np.zeros_like(pairs)
    kept[a, b] = kept[b, a] = True
    return kept


def jaccard_links(sets: list[np.ndarray], pairs: np.ndarray, least: float, columns: int = 4096) -> np.ndarray:
    """The pairs whose sets reach the threshold, by exact counts of common members."""
    sizes = np.array([len(s) for s in sets])
    members, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(codes) > 1
    code = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    owner = owner[shared[codes]]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    common = np.zeros((len(sets),) * 2, np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(code, [start, start + columns])
        block = np.zeros((len(sets), min(columns, int(shared.sum()) - start)), np.float32)
        block[owner[a:b], code[a:b] - start] = 1
        common += block @ block.T
    return pairs & (common + 1e-6 >= least * (sizes[:, None] + sizes - common))


def linked_texts(docs: DataFrame, least: float = LEAST_JACCARD) -> DataFrame:
    """``doc_id``, ``text_key``, ``class_id``, ``n_links`` and ``kept`` of every row of ``docs``.

    ``class_id`` is the least ``doc_id`` of all rows that links lead to, and
    ``kept`` marks the rows of that id and its text. Null texts and texts
    without words link with nothing. ``text_key`` is a hash of the text.
    """
    folder = files.new_folder(docs.sparkSession, "texts")
    rows = files.written(sketches(docs), f"{folder}/sketches")
    known = rows.where("id is not null").groupBy("id")
    distinct = known.agg(F.any_value("minhash").alias("minhash"), F.any_value("bands").alias("bands"))
    banded = distinct.select("id", "minhash", F.explode("bands").alias("group"))

    def prune(batches):
        for tile in whole_tiles(batches):
            values = np.frombuffer(b"".join(tile.column("minhash").to_pylist()), np.uint8).reshape(len(tile), -1)
            near = surviving(values, fresh_pairs(tile), least)
            if near.any():
                ids, own = tile.column("id").to_numpy(), near.any(1)
                yield pa.record_batch([pa.array(ids[own]), pa.array(ids[roots(near)][own])], ["a", "b"])

    near = tiled(banded, f"{folder}/large-bands").mapInArrow(prune, "a bigint, b bigint")
    groups = files.written(components(near, f"{folder}/near"), f"{folder}/groups")

    # One text of each class of equal texts is enough for the exact check.
    copies = rows.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("one"))
    checked = groups.join(copies, "id").select("id", F.col("component").alias("group"), "copies", "one.doc_id", "one.text_key")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_key") == F.col("c.text_key"))
    texts = texts.join(checked.alias("c"), same).select("id", "group", "copies", "text")

    def sets(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                grams, offsets = shingles(part.column("text"))
                grams = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.record_batch([*(part.column(c) for c in ("id", "group", "copies")), pa.array(grams, pa.binary())], ["id", "group", "copies", "grams"])

    def verify(batches):
        for tile in whole_tiles(batches):
            ids, first = np.unique(tile.column("id").to_numpy(), return_index=True)  # repeated rows
            tile = tile.take(pa.array(first))
            grams = [np.frombuffer(g, np.uint64) for g in tile.column("grams").to_pylist()]
            linked = jaccard_links(grams, fresh_pairs(tile), least)
            own = linked.any(1)
            if own.any():
                links = linked @ tile.column("copies").to_numpy()
                yield pa.record_batch([pa.array(x[own]) for x in (ids, ids[roots(linked)], links)], ["a", "b", "links"])

    texts = texts.mapInArrow(sets, "id bigint, group bigint, copies bigint, grams binary")
    found = tiled(texts, f"{folder}/large-groups").mapInArrow(verify, FOUND)
    result = report(rows.select(F.struct("doc_id", "text_key").alias("row"), "id"), found, folder)
    return result.select("row.*", F.col("first.doc_id").alias("class_id"), "n_links", (F.col("row") == F.col("first")).alias("kept"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their class; one row for each class."""
    kept = linked_texts(docs).where("kept").select("doc_id", "text_key").distinct().alias("k")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_key") == F.col("k.text_key"))
    single = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    return keyed.join(kept, same, "left_semi").withColumn("place", single).where("place = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return linked_texts(read_table(spark, data_dir, "documents")).drop("text_key")
