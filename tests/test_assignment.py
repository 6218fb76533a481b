"""Filling open slots: what pools allow, and the best completion against trying all."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftwise.functions.slots import ROLES
from draftwise.operators import drafts as dr
from draftwise.operators import search as gs
from draftwise.operators.catalog import TraitLookup, load_catalog
from draftwise.plans import drafts as plans
from draftwise.plans.catalog import trait_lookup
from draftwise.plans.models import load_logistic


def _pools(spark, members):
    champions = [(c, str(c), *["0" * 10] * 5) for c in range(1, 60)]
    champions = spark.createDataFrame(champions, "champion_id int, name string, p string, q string, w string, e string, r string")
    rows = [(role, c) for role, some in zip(ROLES, members) for c in some]
    return dr.PoolLookup(spark.createDataFrame(rows, "role string, champion_id int"), TraitLookup(load_catalog(champions)))


def test_ten_open_slots_and_nine_champions_are_reported(spark):
    drafts = spark.createDataFrame([(1, [0] * 10, list(range(10)))], "request_id bigint, lineup array<int>, open_slots array<int>")
    population, unfillable = gs.seed_population(drafts, _pools(spark, [range(1, 10)] * 5))
    assert population.count() == 0 and unfillable.count() == 1
    population, unfillable = gs.seed_population(drafts, _pools(spark, [range(1, 11)] * 5))
    assert unfillable.count() == 0
    assert all(sorted(r["lineup"]) == list(range(1, 11)) for r in population.collect())


def test_pools_fill_what_some_filling_fills(spark):
    draw = np.random.default_rng(7)
    for _ in range(6):
        members = [draw.choice(range(1, 8), draw.integers(1, 4), replace=False).tolist() for _ in ROLES]
        rows = [(i, [0 if i >> s & 1 else 50 + s for s in range(10)], [s for s in range(10) if i >> s & 1]) for i in range(1, 300, 7)]
        drafts = spark.createDataFrame(rows, "request_id bigint, lineup array<int>, open_slots array<int>")
        want = {i for i, _, slots in rows if any(len(set(x)) == len(x) for x in product(*(members[s % 5] for s in slots)))}
        population, unfillable = gs.seed_population(drafts, _pools(spark, members), size=8)
        assert {r[0] for r in unfillable.collect()} == {i for i, *_ in rows} - want
        found = population.withColumn("ok", F.size(F.array_distinct("lineup")) == F.size(F.filter("lineup", F.isnotnull)))
        assert {(r["request_id"], r["ok"]) for r in found.collect()} == {(i, True) for i in want}


def test_optimal_lineups_beat_every_completion(spark, sf_small):
    lookup = trait_lookup(spark, sf_small)
    pools, model = plans.pool_lookup(spark, sf_small, lookup), load_logistic(spark, sf_small)[1]
    drafts = {r["request_id"]: r["lineup"] for r in dr.search_drafts(spark.read.parquet(f"{sf_small}/drafts.parquet"), lookup).collect()}
    worth = model.coefficients.toArray().reshape(10, 50) @ np.array(lookup.traits()).T
    value = [dict(zip(lookup.ids, slot)) for slot in worth]
    found = plans.optimal_lineups(spark, sf_small).collect()
    assert {r["request_id"] for r in found} <= set(drafts) and any(r["n_open"] > 2 for r in found)
    for r in found:
        draft, lineup = drafts[r["request_id"]], r["lineup"]
        slots = [s for s in range(10) if draft[s] == 0]
        allowed = [[c for c in pools.by_role[ROLES[s % 5]] if c not in draft] for s in slots]
        assert len(slots) == r["n_open"] and len(set(lineup)) == 10
        assert all(lineup[s] == c for s, c in enumerate(draft) if c) and all(lineup[s] in a for s, a in zip(slots, allowed))
        total = model.intercept + sum(value[s][c] for s, c in enumerate(lineup))
        assert r["win_probability"] == pytest.approx(1 / (1 + np.exp(-total)))
        got = sum(value[s][lineup[s]] for s in slots)
        if len(slots) <= 2:
            tried = (sum(value[s][c] for s, c in zip(slots, x)) for x in product(*allowed) if len(set(x)) == len(x))
            assert got == pytest.approx(max(tried))
        for s, a in zip(slots, allowed):
            assert all(value[s][c] <= value[s][lineup[s]] + 1e-9 for c in a if c not in lineup)


def test_sample_sorts_only_slightly_more_than_it_keeps(spark, monkeypatch):
    from draftwise.operators import features

    ranked, rank = [], features.global_rank
    monkeypatch.setattr(features, "global_rank", lambda df, *args: ranked.append(df.count()) or rank(df, *args))
    assert features.capped_sample(spark.range(200_000), 1000).count() == 1000
    assert 1000 <= ranked[-1] < 1400
    repeated = spark.range(100_000).selectExpr("id % 3 as id")
    assert features.capped_sample(repeated, 1000).count() == 1000
