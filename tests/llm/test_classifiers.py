"""Language and quality on held-out documents, and on texts without words."""

import numpy as np
from pyspark.sql import functions as F

from draftwise.llm import language_id, quality
from draftwise.llm.linear import labelled_sample
from draftwise.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " 12 !? "), (None, "the and of"), (5, "x" * 300_000), (5, "x")]


def test_language_of_held_out_documents(spark, sf_mid):
    found = language_id.document_languages(spark, sf_mid).where("held_out")
    joined = found.join(read_table(spark, sf_mid, "documents").select("doc_id", "lang"), "doc_id")
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, sf_mid):
    found = quality.document_quality(spark, sf_mid).where("held_out")
    joined = found.join(read_table(spark, sf_mid, "labels"), "doc_id").where("quality is not null")
    assert joined.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_odd_texts_have_a_score(spark, sf_small):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("score", F.lit("a clashing name"))
    known, labels = read_table(spark, sf_small, "documents"), read_table(spark, sf_small, "labels")
    model = language_id.train(known)
    rows = language_id.predict_languages(docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    rows = quality.score_quality(docs, quality.train(known, labels)).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_without_labels_nothing_is_judged(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    assert language_id.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict_languages(docs, None).collect()} == {"und"}
    model = quality.train(docs, read_table(spark, sf_small, "labels").limit(0))
    assert model is None and quality.without_poor(docs, model).count() == docs.count()


def test_scores_follow_the_share_of_good_texts_in_samples_of_any_size(spark):
    # Of the plain texts 90 % are good, of the others 40 %.
    rows = [(i, "plain words only" if i % 10 else "SIGNS | and | CAPITALS", int(i // 10 % 10 > 0 if i % 10 else i // 10 % 10 > 5)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    for most in (1000, 6000):
        model = quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), most)
        scores = {r.text: r.score for r in quality.score_quality(docs.limit(20), model).join(docs, "doc_id").collect()}
        assert abs(scores["plain words only"] - 0.9) < 0.05 and scores["SIGNS | and | CAPITALS"] < 0.6


def test_quality_knows_words(spark):
    # Invented adverts and reports of the same sentence shapes.
    draw = np.random.default_rng(2)
    kinds = [["cheap", "pills", "casino", "bonus", "winner", "credit"], ["river", "method", "theory", "museum", "harvest", "treaty"]]
    rows = [(i, " ".join(draw.choice([*kinds[i % 2], "the", "with", "many", "over"], 12)) + ".", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train(docs.where("doc_id < 300").select("doc_id", "text"), docs.select("doc_id", "quality"))
    found = quality.score_quality(docs.where("doc_id >= 300"), model).join(docs, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.95


def test_samples_keep_rare_labels(spark):
    for start in range(0, 800_000, 100_000):
        rows = spark.range(start, start + 49_006).selectExpr("id as doc_id", f"(id - {start}) div 1000 as label")
        kept = labelled_sample(rows, "label", 300)[0].collect()
        assert len(kept) <= 300 and sum(r.label == 49 for r in kept) >= 3
