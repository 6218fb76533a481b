"""Quality of whole texts by naive Bayes support vectors.

Indicators of n-grams of words and of word shapes are scaled by their log-count
ratio between good and bad texts, and a linear hinge-loss model is fitted on them
by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.arrays import bounded_slices, mixed
from draftwise.llm.decontamination import template
from draftwise.llm.linear import calibrate, fit_sparse_hinge, held_out, labelled_sample, sigmoid
from draftwise.llm.text_features import shape_ngrams
from draftwise.sources.tables import read_table

SAMPLE_ROWS = 4000  # the most labelled texts that a fit takes in
WIDTH = 1 << 11
SHARES = (0.0, 1 / 64, 1 / 8)  # an n-gram of shapes counts again when it makes up more than so much of a text
SHAPES = WIDTH * len(SHARES)  # columns of shapes; those of words follow
WORD_BITS = 17
GOOD = 0.7
SLICE_BYTES = 1 << 20


@dataclass
class Indicators:
    """The n-grams that ``count`` texts hold: a text and a column for each."""

    texts: np.ndarray
    columns: np.ndarray
    count: int

    def values(self) -> np.ndarray:
        """Equal within a text, so that its shapes and its words have length 1 each."""
        part = 2 * self.texts + (self.columns >= SHAPES)
        return 1 / np.sqrt(np.bincount(part, minlength=2 * self.count)[part])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values() * weights[self.columns], self.count) + weights[-1]


def indicators(texts: pa.Array) -> Indicators:
    """Which n-grams of one to three word shapes are in a text at all and in larger shares, and which words and pairs of words."""
    counts, sizes = shape_ngrams(texts, WIDTH)
    rows, columns = np.nonzero(np.hstack([counts > share * sizes[:, None] for share in SHARES]))
    read = template(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(read.offsets))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    grams = np.append(mixed(read.words), mixed(read.words[pairs] * np.uint64(3) + read.words[pairs + 1]))
    bins = (grams >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    held = np.unique(np.append(owner, owner[pairs]) << WORD_BITS | bins)
    words = SHAPES + (held & (1 << WORD_BITS) - 1)
    return Indicators(np.append(rows, held >> WORD_BITS), np.append(columns, words), len(texts))


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, found: Indicators) -> np.ndarray:
        """How likely each text is good, 0 to 1."""
        return sigmoid(self.slope * found.margins(self.weights) + self.shift)


def _ratios(found: Indicators, good: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Log-count ratio of every column between good and bad texts, 1 at most for shapes and for words."""
    seen = [
        1 + np.bincount(found.columns[(used & (good == side))[found.texts]], minlength=SHAPES + (1 << WORD_BITS))
        for side in (True, False)
    ]
    parts = []
    for part in (slice(SHAPES), slice(SHAPES, None)):
        ratio = np.log(seen[0][part] / seen[0][part].sum()) - np.log(seen[1][part] / seen[1][part].sum())
        parts.append(ratio / max(np.abs(ratio).max(), 1e-9))
    return np.concatenate(parts).astype(np.float32)


def fit(found: Indicators, good: np.ndarray, odds: float) -> QualityModel:
    """Fit on indicators, ordered by text, and labels; a fifth of the texts sets the probabilities.

    ``odds`` are those of good to bad texts where the texts were drawn from, which
    may differ from those among them.
    """
    width = SHAPES + (1 << WORD_BITS)
    if good.all() or not good.any():
        return QualityModel(np.zeros(width + 1, np.float32), 0.0, 4.0 if good.all() else -4.0)
    last = np.arange(found.count) % 5 == 4
    if good[last].all() or not good[last].any() or good[~last].all() or not good[~last].any():
        last[:] = False
    ratio = _ratios(found, good, ~last)
    edges = np.searchsorted(found.texts, np.arange(1, found.count))
    values, columns = (np.split(x, edges) for x in (found.values() * ratio[found.columns], found.columns))
    fitted = np.flatnonzero(~last)
    signs = np.where(good[fitted], 1.0, -1.0)
    weights = fit_sparse_hinge([values[i] for i in fitted], [columns[i] for i in fitted], width, signs, cost=10)
    weights *= np.append(ratio, np.float32(1))
    checked = last if last.any() else ~last
    slope, shift = calibrate(found.margins(weights)[checked], good[checked])
    return QualityModel(weights, slope, shift + float(np.log(odds * (~good[checked]).sum() / good[checked].sum())))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``most`` texts whose ``quality`` is 0 or 1; none without such texts."""
    sample, counts = labelled_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "quality", most)
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "quality")

    def featured(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                held = indicators(part.column("text"))
                order = np.argsort(held.texts, kind="stable")
                edges = np.searchsorted(held.texts[order], np.arange(1, held.count))
                rows = np.split(held.columns[order].astype(np.int32), edges)
                yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), part.column("quality")], ["row", "quality"])

    found = texts.mapInArrow(featured, "row binary, quality int").toPandas().sort_values(["row", "quality"])
    if found.empty:
        return None
    found = found.sample(frac=1, random_state=5)
    rows = [np.frombuffer(r, np.int32) for r in found.row]
    held = Indicators(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows), len(rows))
    return fit(held, found.quality.to_numpy() == 1, counts.get(1, 0) / max(1, counts.get(0, 0)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its text alone.

    Null and empty texts are scored as texts without words; without a model
    every text has score 1, so that nothing is rejected on no evidence.
    """

    def score(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                scores = model.score(indicators(part.column("text")))
                yield pa.record_batch([part.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out quarter's labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = score_quality(docs, train(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def without_poor(docs: DataFrame, model: QualityModel | None, least: float = GOOD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""

    def keep(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                yield part.filter(pa.array(model.score(indicators(part.column("text"))) >= least))

    return docs if model is None else docs.mapInArrow(keep, docs.schema)
