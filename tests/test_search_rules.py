"""Each rule of the lineup search on small made-up populations, so that a broken rule fails a test."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from draftwise.operators import drafts as dr
from draftwise.operators import search as gs
from draftwise.operators.catalog import TraitLookup, load_catalog

POPULATION = (
    "request_id bigint, individual_id bigint, cohort string, lineup array<int>, fitness double, open_slots array<int>"
)


def _population(spark, fitness, requests=1):
    rows = [
        (r, i, "mature", [i * 10 + s for s in range(1, 11)], float(f), [0])
        for r in range(requests)
        for i, f in enumerate(fitness)
    ]
    return spark.createDataFrame(rows, POPULATION)


def _pools(spark, **pools):
    champions = spark.createDataFrame(
        [(c, str(c), *["0" * 10] * 5) for c in range(1, 60)],
        "champion_id int, name string, p string, q string, w string, e string, r string",
    )
    rows = [(role, c) for role, members in pools.items() for c in members]
    return dr.PoolLookup(spark.createDataFrame(rows, "role string, champion_id int"), TraitLookup(load_catalog(champions)))


@pytest.mark.parametrize("step", [gs.halve_offspring, gs.survive])
def test_tournaments_keep_the_fitter(spark, step):
    kept = step(_population(spark, range(10), requests=20)).collect()
    assert len(kept) == 20 * 5
    for r in range(20):
        fitness = {x["fitness"] for x in kept if x["request_id"] == r}
        assert 9.0 in fitness and 0.0 not in fitness


def test_crossover_takes_slots_from_both_parents(spark):
    first, second = list(range(1, 11)), list(range(11, 21))
    pairs = spark.createDataFrame(
        [(r, 0, first, second) for r in range(1000)], "request_id bigint, pair_id bigint, first array<int>, second array<int>"
    )
    for mix in (0.0, 0.3, 1.0):
        children = [r["child"] for r in gs.crossover(pairs, mix).collect()]
        assert all(c in (a, b) for child in children for c, a, b in zip(child, first, second))
        share = sum(c > 10 for child in children for c in child) / 10_000
        assert share == pytest.approx(mix, abs=0.02 if 0 < mix < 1 else 0)


def test_mutation_redraws_its_share_of_open_slots_only(spark):
    pools = _pools(spark, top=range(20, 40), jug=range(40, 60), mid=[1], bot=[1], sup=[1])
    lineup = [20, 40, *range(1, 9)]
    rows = spark.createDataFrame(
        [(r, 0, lineup, [0, 1]) for r in range(2000)],
        "request_id bigint, individual_id bigint, lineup array<int>, open_slots array<int>",
    )
    found = [r["lineup"] for r in gs.mutate(rows, pools, rate=0.4).collect()]
    assert all(x[2:] == lineup[2:] and 20 <= x[0] < 40 <= x[1] < 60 for x in found)
    changed = sum((x[0] != 20) + (x[1] != 40) for x in found) / 4000
    assert changed == pytest.approx(0.4 * 19 / 20, abs=0.03)


def test_roulette_prefers_fitness_in_proportion(spark):
    pairs = gs.select_parents(_population(spark, [1, 6, 2, 1], requests=800), seed=5).collect()
    first = [p["first"][0] // 10 for p in pairs]
    assert len(first) == 3200
    for individual, share in enumerate([0.1, 0.6, 0.2, 0.1]):
        assert first.count(individual) / 3200 == pytest.approx(share, abs=0.03)


def test_small_pools_are_filled_whenever_they_can_be(spark):
    pools = _pools(spark, top=[1, 2], jug=[1], mid=range(10, 30), bot=[5], sup=[5])
    drafts = spark.createDataFrame(
        [(1, [0, 0, 0, *range(40, 47)], [0, 1, 2]), (2, [40, 41, 42, 0, 0, *range(50, 55)], [3, 4])],
        "request_id bigint, lineup array<int>, open_slots array<int>",
    )
    population, unfillable = gs.seed_population(drafts, pools)
    rows = population.collect()
    assert len(rows) == 100 and {r["request_id"] for r in rows} == {1}
    assert all(r["lineup"][:2] == [2, 1] and 10 <= r["lineup"][2] < 30 for r in rows)
    assert [r["request_id"] for r in unfillable.collect()] == [2]


@pytest.mark.parametrize("step, columns", [
    (gs.breeding_split, ["individual_id", "breeds"]),
    (gs.cumulative_fitness, ["individual_id", "position", "running"]),
    (gs.mean_fitness, ["n_kept", "mean_fitness"]),
])
def test_a_drawn_population_is_scored_in_batches(spark, step, columns):
    @F.pandas_udf("double")
    def total(lineups: pd.Series) -> pd.Series:
        return lineups.map(lambda lineup: float(sum(lineup)))

    pools = _pools(spark, **{role: range(10 * k + 1, 10 * k + 9) for k, role in enumerate(dr.ROLES)})
    drafts = spark.createDataFrame([(r, [0] * 10, list(range(10))) for r in range(3)], "request_id bigint, lineup array<int>, open_slots array<int>")
    seeded, _ = gs.seed_population(drafts, pools, size=10)
    scored = gs.score_population(seeded, lambda rows: rows.withColumn("fitness", total("lineup")))
    assert len(step(scored).select("request_id", *columns).collect()) == (3 if step is gs.mean_fitness else 30)


def test_open_slots_are_filled_by_whole_batches(spark):
    pools = _pools(spark, top=[1, 2, 3, 4], jug=[2, 3], mid=[9], bot=[9], sup=[5])
    fill = gs._slot_filler(pools).func
    asked = [[0, 0, *range(40, 48)], [1, 0, 2, *range(40, 47)], [40, 41, 0, 0, *range(50, 56)]]
    numbers = [[2, -1, *[0] * 8], [0, 7, *[0] * 8], [0] * 10]
    found = fill(pa.array(asked, pa.list_(pa.int32())), pa.array(numbers, pa.list_(pa.int64()))).to_pylist()
    assert found == [[3, 2, *range(40, 48)], [1, 3, 2, *range(40, 47)], None]


@pytest.mark.parametrize("step", [gs.halve_offspring, gs.survive])
def test_tournaments_do_not_gather_lineups(spark, step):
    assert "Aggregate" not in step(_population(spark, range(10)))._jdf.queryExecution().toString()
