"""Language of whole texts: first the family, then pairs of languages within it.

Linear support vector machines tell families apart, and one machine for each
pair of languages of a family votes on the language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.arrays import bounded_slices
from draftwise.llm.linear import fit_hinge, held_out, labelled_sample, margins, sigmoid
from draftwise.llm.text_features import letter_ngrams
from draftwise.sources.tables import read_table

# Language codes by family. A language that stands in none is a family by itself.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-iranian": ("hi", "ur", "fa", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt", "am"),
}
SAMPLE_ROWS = 3000  # the most texts that a fit takes in
WIDTH = 1 << 12
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


def features(texts: pa.Array) -> np.ndarray:
    rows = np.sqrt(letter_ngrams(texts, WIDTH)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


@dataclass
class LanguageModel:
    """``families`` maps each family to its languages; weights are stacked as columns."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray | None]

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of every row of features and how sure it is, 0 to 1."""
        near = np.stack([margins(rows, w) for w in self.family_weights], 1)
        family = near.argmax(1)
        rest = np.sort(near, axis=1)[:, -2] if near.shape[1] > 1 else np.full(len(rows), -1.0)
        score = sigmoid(2 * (near[np.arange(len(rows)), family] - rest))
        names = np.empty(len(rows), object)
        for f, languages in enumerate(self.families):
            own = np.flatnonzero(family == f)
            if not len(own) or len(languages) == 1:
                names[own] = languages[0]
                continue
            votes = np.zeros((len(own), len(languages)))
            sure = np.ones((len(own), len(languages)))
            for (a, b), weights in zip(combinations(range(len(languages)), 2), self.pair_weights[f]):
                first = sigmoid(4 * margins(rows[own], weights))
                votes[:, a] += (first >= 0.5) + first * 1e-3
                votes[:, b] += (first < 0.5) + (1 - first) * 1e-3
                sure[:, a] = np.minimum(sure[:, a], first)
                sure[:, b] = np.minimum(sure[:, b], 1 - first)
            best = votes.argmax(1)
            names[own] = np.array(languages, object)[best]
            score[own] *= sure[np.arange(len(own)), best]
        return names.tolist(), score


def fit(rows: np.ndarray, langs: list[str]) -> LanguageModel:
    """Fit on features and their languages, at least one row."""
    langs = np.array(langs, object)
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = list(groups.values())
    sign = lambda inside: np.where(inside, 1.0, -1.0)
    family_weights = np.stack([fit_hinge(rows, sign(np.isin(langs, own)), cost=10) for own in families])
    pairs = []
    for own in families:
        fits = []
        for a, b in combinations(own, 2):
            both = np.isin(langs, [a, b])
            fits.append(fit_hinge(rows[both], sign(langs[both] == a), cost=10))
        pairs.append(np.stack(fits) if fits else None)
    return LanguageModel(families, family_weights, pairs)


def train(docs: DataFrame, most: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on at most ``most`` texts with a language; none without such texts."""
    sample = labelled_sample(docs.where(F.col("text").rlike(r"\p{L}")), "lang", most)[0].select("text", "lang")

    def featured(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                rows = features(part.column("text")).astype(np.float16)
                yield pa.record_batch([pa.array([r.tobytes() for r in rows]), part.column("lang")], ["row", "lang"])

    found = sample.mapInArrow(featured, "row binary, lang string").toPandas()
    if found.empty:
        return None
    return fit(np.stack([np.frombuffer(r, np.float16) for r in found.row]).astype(np.float32), found.lang.tolist())


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` from its text alone.

    Texts that are null or hold no letter, and all texts without a model, are
    ``und`` with score 0.
    """

    def predict(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                names, score = model.predict(features(part.column("text")))
                letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                names = [name if ok else UNKNOWN for name, ok in zip(names, letters)]
                columns = [part.column("doc_id"), pa.array(names), pa.array(np.where(letters, score, 0.0), pa.float64())]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
