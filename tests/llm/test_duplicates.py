"""Links and components against brute force, with copies, ties and odd rows."""

import tracemalloc

import numpy as np
import pytest

from draftwise.llm import embedding_duplicates, links, near_duplicates


def _components(count, pairs):
    first = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    return first


@pytest.mark.parametrize("tile_rows", [512, 7])
def test_vectors_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_duplicates, "HOME_ROWS", tile_rows)  # small tiles cut every cell into blocks
    monkeypatch.setattr(embedding_duplicates, "VISITOR_ROWS", 2 * tile_rows)
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 60)
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(200, 64))
    rows = np.concatenate([rows, rows[:40] + draw.normal(scale=0.2, size=(40, 64)), rows[:30], rows[:1].repeat(25, 0)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    table = [(i, r) for i, r in enumerate([*rows.tolist(), *odd])]
    vectors = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    found = sorted(embedding_duplicates.linked_vectors(vectors).collect())
    first = _components(len(table), list(zip(*np.nonzero(linked))))
    want = [(i, int(linked[i].sum()) if i < len(rows) else 0, first[i], first[i] == i) for i in range(len(table))]
    assert [tuple(r) for r in found] == want


def test_no_link_is_lost_between_cells_when_vectors_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 60)
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(300, 4)) @ draw.normal(size=(4, 384))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embedding_duplicates.linked_vectors(vectors).collect()}
    assert [found[i] for i in range(300)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("tile_rows", [512, 7])
def test_texts_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(links, "TILE_ROWS", tile_rows)  # small tiles cut every group into blocks
    draw = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(500)])
    base = [draw.choice(words, n).tolist() for n in draw.integers(3, 120, 60)]
    near = []
    for text in base[:40] + base[:1] * 20:
        text = text.copy()
        text[draw.integers(len(text))] = "changed"
        near.append(text)
    texts = [" ".join(t) for t in base + near + base[:10]] + ["", " ", "one", "One", "two words"]
    sets = [_shingles(t) for t in texts]
    pairs = [
        (a, b)
        for a in range(len(texts))
        for b in range(len(texts))
        if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string").selectExpr("*", "1 as id")
    found = near_duplicates.linked_texts(docs).where("doc_id is not null").orderBy("doc_id").collect()
    first = _components(len(texts), pairs)
    assert [r.class_id for r in found] == first
    assert [r.n_links for r in found] == [sum(a == i for a, _ in pairs) for i in range(len(texts))]
    kept = near_duplicates.without_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(first))
    assert kept.where("doc_id is null").count() == 1


def test_long_chains_are_one_component(spark, scratch_dir):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    found = links.components(edges, scratch_dir).collect()
    assert len({r.component for r in found if r.id <= 60}) == 1 and len({r.component for r in found}) == 2


def test_empty_tables(spark):
    assert near_duplicates.linked_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert embedding_duplicates.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_vectors_find_their_cells_in_little_memory():
    draw = np.random.default_rng(3)
    unit = lambda n: (x := draw.normal(size=(n, 16))) / np.linalg.norm(x, axis=1, keepdims=True)
    rows, middle = unit(5000), unit(3000)
    tracemalloc.start()
    homes = 0
    for row, cell, at_home in embedding_duplicates.visited(rows, middle, 0.01):
        assert (cell[at_home] == (rows[row[at_home]] @ middle.T).argmax(1)).all()
        homes += at_home.sum()
    assert homes == len(rows)
    assert tracemalloc.get_traced_memory()[1] < 80e6  # all distances at once take 120 MB
    tracemalloc.stop()
