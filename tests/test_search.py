"""Lineup search steps on the smallest tables: laws of each step, checked
against plain Python over the collected rows."""

import collections

import pytest
from pyspark.sql import functions as F

from draftwise.operators import search as gs
from draftwise.plans import search


@pytest.fixture(scope="module")
def ctx(spark, sf_small):
    return search.SearchContext(spark, sf_small, gs.SearchConfig(generations=2))


@pytest.fixture(scope="module")
def scored(ctx):
    return ctx.scored_seed().cache()


def _drafts(ctx):
    return {r["request_id"]: (list(r["lineup"]), list(r["open_slots"])) for r in ctx.drafts.collect()}


def _check_lineups(ctx, rows):
    drafts = _drafts(ctx)
    roles = ["top", "jug", "mid", "bot", "sup"]
    for r in rows:
        lineup, open_slots = drafts[r["request_id"]]
        got = list(r["lineup"])
        assert len(set(got)) == 10 and 0 not in got
        for s in range(10):
            if s in open_slots:
                assert got[s] in ctx.pools.by_role[roles[s % 5]]
            else:
                assert got[s] == lineup[s]


def test_seed_population(ctx, scored):
    rows = scored.collect()
    per = collections.Counter(r["request_id"] for r in rows)
    seeded, unfillable = ctx.seeded()
    bad = {r[0] for r in unfillable.collect()}
    assert set(per) | bad == set(_drafts(ctx)) and not (set(per) & bad)
    assert set(per.values()) == {100}
    assert {r["cohort"] for r in rows} == {"mature"}
    _check_lineups(ctx, rows)
    again = gs.seed_population(ctx.drafts.repartition(7), ctx.pools, 100, ctx.config.seed)[0]
    assert sorted(map(lambda r: (r[0], r[1], tuple(r[3])), seeded.collect())) == sorted(
        map(lambda r: (r[0], r[1], tuple(r[3])), again.collect()))
    for r in rows:
        assert 0 < r["fitness"] < 10000


def test_breeding_cumulative_mean(scored):
    rows = scored.collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["request_id"]].append(r)
    split = {(r[0], r[1]): r[2] for r in gs.breeding_split(scored).select("request_id", "individual_id", "breeds").collect()}
    cum = {(r[0], r[1]): (r[2], r[3]) for r in gs.cumulative_fitness(scored).select("request_id", "individual_id", "position", "running").collect()}
    means = {r[0]: (r[1], r[2]) for r in gs.mean_fitness(scored, 30).collect()}
    for req, members in by.items():
        order = sorted(members, key=lambda r: (-r["fitness"], r["individual_id"]))
        k = max(1, int(0.7 * len(order)))
        total = 0.0
        for pos, r in enumerate(order, 1):
            assert split[(req, r["individual_id"])] == (pos <= k)
            total += r["fitness"]
            assert cum[(req, r["individual_id"])][0] == pos
            assert abs(cum[(req, r["individual_id"])][1] - total) < 1e-6
        kept = sorted(members, key=lambda r: (r["fitness"], -r["individual_id"]))[30:]
        assert means[req][0] == len(kept)
        assert abs(means[req][1] - sum(r["fitness"] for r in kept) / len(kept)) < 1e-6


def test_crossover_and_mutation_laws(ctx, scored):
    split = gs.breeding_split(scored)
    pairs = gs.select_parents(split.filter("breeds").drop("breeds"), 5, 0).cache()
    n_breeders = collections.Counter(r[0] for r in split.filter("breeds").select("request_id").collect())
    n_pairs = collections.Counter(r[0] for r in pairs.select("request_id").collect())
    assert n_pairs == n_breeders
    identity = gs.crossover(pairs, mix=0.0, seed=5)
    assert all(list(a) == list(b) for a, b in identity.join(pairs, ["request_id", "pair_id"]).select("child", "first").collect())
    mixed = gs.crossover(pairs, mix=0.5, seed=5).join(pairs, ["request_id", "pair_id"]).collect()
    for r in mixed:
        assert all(c in (f, s) for c, f, s in zip(r["child"], r["first"], r["second"]))
        assert len(set(r["child"])) == 10
    children = gs.offspring(pairs, 0.5, 5, 0)
    mutated = gs.mutate(children, ctx.pools, 0.5, 5, 0).collect()
    _check_lineups(ctx, mutated)


def test_halve_and_survive(ctx, scored):
    halved = gs.halve_offspring(scored, seed=3).collect()
    per = collections.Counter(r["request_id"] for r in halved)
    assert set(per.values()) == {50}
    assert len({(r["request_id"], r["individual_id"]) for r in halved}) == len(halved)
    survivors = gs.survive(scored, keep=50, seed=3).collect()
    assert set(collections.Counter(r["request_id"] for r in survivors).values()) == {50}
    aged = gs.age_cohorts(scored.withColumn("cohort", F.lit("immature"))).select("cohort").distinct().collect()
    assert [r[0] for r in aged] == ["toBeMature"]


def test_generation_laws(ctx, scored):
    g0 = gs.generation_step(scored, 0, ctx.pools, ctx.scorer, ctx.config).cache()
    counts = collections.Counter((r["request_id"], r["cohort"]) for r in g0.collect())
    for (req, cohort), n in counts.items():
        assert (cohort, n) in {("mature", 50), ("toBeMature", 100)}
    _check_lineups(ctx, g0.collect())
    g1 = gs.generation_step(g0, 1, ctx.pools, ctx.scorer, ctx.config).collect()
    counts = collections.Counter((r["request_id"], r["cohort"]) for r in g1)
    assert set(counts.values()) == {50}
    assert len({(r["request_id"], r["individual_id"]) for r in g1}) == len(g1)
    _check_lineups(ctx, g1)


def test_search_resumes_after_a_stop(spark, ctx, scratch_dir, monkeypatch):
    real = gs.generation_step
    calls = []

    def failing(pop, g, *args, **kwargs):
        calls.append(g)
        if g == 1:
            raise RuntimeError("stopped")
        return real(pop, g, *args, **kwargs)

    monkeypatch.setattr(gs, "generation_step", failing)
    with pytest.raises(RuntimeError):
        search.run_search(ctx, root=scratch_dir + "/search")
    monkeypatch.setattr(gs, "generation_step", lambda pop, g, *a, **k: (calls.append(g), real(pop, g, *a, **k))[1])
    solutions, _ = search.run_search(ctx, root=scratch_dir + "/search")
    assert calls == [0, 1, 1]
    rows = solutions.collect()
    per = collections.Counter(r["request_id"] for r in rows)
    assert set(per.values()) == {100}
    ranks = collections.defaultdict(list)
    for r in rows:
        ranks[r["request_id"]].append((r["rank"], r["fitness"]))
    for req, rs in ranks.items():
        rs.sort()
        assert [r for r, _ in rs] == list(range(1, 101))
        assert all(a[1] >= b[1] for a, b in zip(rs, rs[1:]))
    _check_lineups(ctx, rows)
    votes = gs.slot_votes(solutions, ctx.drafts).groupBy("request_id", "slot").agg(F.sum("votes").alias("v"))
    assert {r["v"] for r in votes.collect()} == {100}
    # on drafts with one or two open slots the search can match, never beat, brute force
    from draftwise.operators import drafts as dr

    completions = dr.exhaustive_completions(ctx.drafts.select("request_id", "lineup"), ctx.lookup, ctx.pools)
    best = {r["request_id"]: r["win_probability"] for r in dr.best_completion(completions, ctx.scorer_probability).collect()}
    top = {r["request_id"]: r["fitness"] for r in solutions.filter("rank = 1").collect()}
    assert best and set(best) <= set(top)
    for req, p in best.items():
        assert top[req] <= p * 10000 + 1e-6


def test_search_without_qualifying_drafts(spark, sf_small, scratch_dir):
    empty = search.SearchContext(spark, sf_small, gs.SearchConfig(generations=1))
    empty.drafts = empty.drafts.filter(F.lit(False))
    solutions, unfillable = search.run_search(empty, root=scratch_dir + "/empty")
    assert solutions.count() == 0 and unfillable.count() == 0
