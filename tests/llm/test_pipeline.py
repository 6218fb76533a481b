"""The corpus pipeline, stage by stage and as a whole, with planted and odd documents."""

import pyarrow as pa
import pytest

import corpus_pipeline
from draftwise.llm import byte_bpe
from draftwise.sources.tables import read_table

FILTERS = [stage for stage in corpus_pipeline.STAGES if stage[0] != "tokens"]


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    """Texts of documents labelled good, long enough that an edit leaves them near copies."""
    good = read_table(spark, sf_small, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    rows = read_table(spark, sf_small, "documents").join(good, "doc_id").where("length(text) > 2000").orderBy("doc_id")
    return [r.text for r in rows.select("text").limit(12).collect()]


def test_planted_documents_are_caught_and_clean_ones_kept(spark, sf_small, scratch_dir, clean):
    item = read_table(spark, sf_small, "benchmark").where("text is not null").orderBy("item_id").first().text
    # The least ids stand for their class, also where a stored text is a near copy.
    planted = {
        -6: clean[0],
        -5: clean[0],  # exact copy
        -4: clean[0] + " and more",  # near copy
        -3: f"{clean[1]} {item} {clean[2]}",  # benchmark passage
        -2: clean[3] + " Write to ann.example@mail.example.org for more.",  # made-up address
        -1: clean[4],
    }
    kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([(i, t, "en", "planted", len(t)) for i, t in planted.items()], kinds)
    known = read_table(spark, sf_small, "documents")
    known.union(docs).write.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, sf_small, name).write.parquet(f"{scratch_dir}/{name}.parquet")

    rows = corpus_pipeline.run(spark, scratch_dir).where("doc_id < 0").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [-6, -2, -1]
    data, edges = byte_bpe.load(byte_bpe.default_ranks()).decode(pa.array([r.ids for r in rows], pa.list_(pa.int32())))
    texts = [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]
    assert texts == [clean[0], clean[3] + " Write to [EMAIL] for more.", clean[4]]


@pytest.mark.parametrize("name,stage", FILTERS, ids=[name for name, _ in FILTERS])
def test_stages_take_odd_rows_and_return_all_columns(spark, sf_small, clean, name, stage):
    rows = [(1, clean[0], 1), (1, clean[0], 1), (2, None, None), (None, clean[1], 3), (None, None, None), (3, "", 4), (4, clean[2] * 100, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _key bigint")
    # Names that a stage might use for its own columns.
    docs = docs.selectExpr("*", *(f"'own' as `{c}`" for c in ("_found", "_exact", "row", "text_key", "place", "id", "kept")))
    found = stage(spark, docs, sf_small)
    assert found.columns == docs.columns
    kept = found.collect()
    texts = {r.doc_id: r.text for r in kept}
    assert all(texts[i] == text for i, text, _ in rows if i in (1, 4))
    assert {(r.doc_id, r._key) for r in kept} >= {(1, 1), (None, 3), (4, 5)}
    assert all(r.row == r._found == "own" for r in kept)
    assert sum(r.doc_id == 1 for r in kept) == (1 if name == "near duplicates" else 2)


def test_stages_take_empty_tables(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf_small)
        assert found.count() == 0
