"""Genetic lineup search over a table of drafts.

Every step works on a population table keyed by ``request_id`` with columns
``individual_id, cohort, lineup, fitness`` (and ``open_slots``, the draft's
open slot indexes). A request's population is bounded by the configured
population size, never by the data, so per-request windows and the per-request
parent arrays stay small however many drafts are searched; the drafts
themselves are spread over the cluster by ``request_id``.

All random choices are seeded hashes of (seed, purpose, request, generation,
individual, slot), so results do not depend on partitioning or retries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions.hashing import hash64, index_below, uniform
from draftwise.functions.materialize import computed_once
from draftwise.functions.slots import OPEN, ROLES
from draftwise.operators.drafts import PoolLookup, fill_slot
from draftwise.operators.models import Scorer, spread_over_cores

MATURE, TO_BE_MATURE, IMMATURE = "mature", "toBeMature", "immature"
ID_STRIDE = 1 << 24  # individual ids of generation g start at (g + 1) * ID_STRIDE
FITNESS_SCALE = 10_000.0
POPULATION_COLUMNS = ["request_id", "individual_id", "cohort", "lineup", "fitness"]


@dataclass(frozen=True)
class SearchConfig:
    size: int = 100
    generations: int = 50
    share: float = 0.7
    rate: float = 0.04
    mix: float = 0.5
    seed: int = 1234
    all_breed_generations: tuple[int, ...] = (15, 30, 45)

    def __post_init__(self):
        if not 2 <= self.size < ID_STRIDE // 4:
            raise ValueError(f"population size must be between 2 and {ID_STRIDE // 4 - 1}")
        if not (0.0 < self.share <= 1.0 and 0.0 <= self.rate <= 1.0 and 0.0 <= self.mix <= 1.0):
            raise ValueError("share must be in (0, 1]; rate and mix in [0, 1]")

    @property
    def keep(self) -> int:
        return self.size // 2


def _by_request() -> Window:
    return Window.partitionBy("request_id")


# ---------------------------------------------------------------- seeding


def _slot_filler(pools: PoolLookup):
    """A function of lineups and ten random numbers each that fills the open slots in order; null where a pool runs dry.

    A number picks among the champions of the slot's pool that are not yet in
    the lineup, whole batches at a time.
    """
    members = [np.array(pools.by_role[r], np.int32) for r in ROLES]  # ascending

    @F.arrow_udf("array<int>")
    def filled(lineups: pa.Array, numbers: pa.Array) -> pa.Array:
        found = lineups.flatten().to_numpy(zero_copy_only=False).reshape(-1, 10).copy()
        numbers = numbers.flatten().to_numpy(zero_copy_only=False).reshape(-1, 10)
        dry = np.zeros(len(found), bool)
        for slot in range(10):
            pool, rows = members[slot % 5], np.flatnonzero((found[:, slot] == OPEN) & ~dry)
            taken = np.searchsorted(pool, found[rows])
            taken[~np.isin(found[rows], pool)] = len(pool)
            taken.sort(axis=1)
            taken[:, 1:][taken[:, 1:] == taken[:, :-1]] = len(pool)
            free = len(pool) - (taken < len(pool)).sum(axis=1)
            dry[rows[free == 0]] = True
            rows, taken, free = rows[free > 0], taken[free > 0], free[free > 0]
            pick = numbers[rows, slot] % free
            for place in taken.T:  # step over the taken ones
                pick += place <= pick
            found[rows, slot] = pool[pick]
        offsets = pa.array(np.arange(0, found.size + 1, 10, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel()), mask=pa.array(dry))

    return filled


def seed_population(drafts: DataFrame, pools: PoolLookup, size: int = 100, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """``size`` individuals per search draft, cohort ``mature``.

    ``drafts`` has ``request_id, lineup, open_slots``. Open slots are filled in
    slot order, each by a uniform draw from its pool minus the champions
    already in the lineup. Where those draws run a pool dry, they are repeated
    without the champions that later slots cannot spare. Returns
    ``(population, unfillable)``; drafts whose pools cannot fill them are
    reported in ``unfillable`` before any draw. Drafts are spread by request
    over the cluster before each is copied ``size`` times, so the population
    starts partitioned by request.
    """
    fillable = pools.can_fill(F.col("lineup"), F.col("open_slots"))
    rows = spread_over_cores(drafts.filter(fillable), "request_id").select(
        "request_id", "lineup", "open_slots",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(size - 1).cast("bigint"))).alias("individual_id"),
    )

    keys = [F.col("request_id"), F.col("individual_id")]

    def fill_with_care(acc: Column, s: Column) -> Column:
        needed = pools.needed_later(acc, F.filter("open_slots", lambda later: later > s))
        avail = F.array_except(F.array_except(pools.slot_pool(s), acc), needed)
        return fill_slot(acc, s, F.try_element_at(avail, index_below(F.size(avail), seed, "seed", *keys, s) + 1))

    numbers = F.array(*[hash64(seed, "seed", *keys, F.lit(s)) for s in range(10)])
    rows = rows.withColumn("_drawn", _slot_filler(pools)(F.col("lineup"), numbers)).withColumnRenamed("lineup", "_asked")
    again = F.aggregate("open_slots", F.col("_asked"), fill_with_care)
    rows = computed_once(rows, F.when(F.col("_drawn").isNull(), again).otherwise(F.col("_drawn")).alias("lineup"))
    population = rows.select("request_id", "individual_id", F.lit(MATURE).alias("cohort"), "lineup", "open_slots")
    return population, drafts.filter(~fillable).select("request_id")


def score_population(population: DataFrame, scorer: Scorer) -> DataFrame:
    """``fitness`` = 10,000 x the win probability of each lineup (scorer scaled by the caller)."""
    return scorer(population.drop("fitness") if "fitness" in population.columns else population)


# ---------------------------------------------------------------- ranking windows


def breeding_split(population: DataFrame, share: float = 0.7, all_breed: bool = False) -> DataFrame:
    """Mature individuals with ``breeds``: the fittest ``max(1, floor(share * n))``
    per request (ties to the lower individual id), or all of them."""
    mature = population.filter(F.col("cohort") == MATURE)
    if all_breed:
        return mature.withColumn("breeds", F.lit(True))
    order = _by_request().orderBy(F.col("fitness").desc(), F.col("individual_id"))
    k = F.greatest(F.lit(1), F.floor(F.lit(share) * F.count(F.lit(1)).over(_by_request())))
    return mature.withColumn("breeds", F.row_number().over(order) <= k)


def cumulative_fitness(population: DataFrame) -> DataFrame:
    """Running fitness per request, fittest first (ties by individual id), with ``position``."""
    order = _by_request().orderBy(F.col("fitness").desc(), F.col("individual_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return population.withColumn("position", F.row_number().over(order).cast("int")).withColumn(
        "running", F.sum("fitness").over(running)
    )


def mean_fitness(population: DataFrame, drop_worst: int = 0) -> DataFrame:
    """Mean fitness per request after dropping the ``drop_worst`` least fit
    (ties: the higher individual id goes first); null when none remain."""
    worst_first = _by_request().orderBy(F.col("fitness").asc(), F.col("individual_id").desc())
    ranked = population.withColumn("_w", F.row_number().over(worst_first))
    return ranked.groupBy("request_id").agg(
        F.count_if(F.col("_w") > drop_worst).alias("n_kept"),
        F.avg(F.when(F.col("_w") > drop_worst, F.col("fitness"))).alias("mean_fitness"),
    )


def age_cohorts(population: DataFrame) -> DataFrame:
    """toBeMature becomes mature, immature becomes toBeMature, mature stays."""
    return population.withColumn(
        "cohort",
        F.when(F.col("cohort") == TO_BE_MATURE, F.lit(MATURE))
        .when(F.col("cohort") == IMMATURE, F.lit(TO_BE_MATURE))
        .otherwise(F.col("cohort")),
    )


# ---------------------------------------------------------------- reproduction


def select_parents(breeders: DataFrame, seed: int, generation: int = 0) -> DataFrame:
    """Roulette selection: per request with n breeders, n pairs of two independent draws.

    A draw r is uniform in [0, total fitness) and takes the first breeder,
    fittest first, whose running sum reaches r; a zero total takes the first.
    The breeders of one request (bounded by the population size) are gathered
    into one array so each draw is an array scan, not a join.
    """
    ranked = cumulative_fitness(breeders)
    per_request = ranked.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "running", "individual_id", "lineup", "open_slots"))).alias("_b")
    ).withColumn("_run", F.transform("_b", lambda b: b["running"]))

    def pick(r: Column) -> Column:
        # first breeder, fittest first, whose running sum reaches r
        below = F.size(F.filter("_run", lambda x: x < r))
        return F.element_at("_b", F.least(below + 1, F.size("_b")))

    total = F.element_at("_run", -1)

    def draw(i: Column, k: int) -> Column:
        return uniform(seed, f"parent{k}", F.col("request_id"), F.lit(generation), i) * total

    draws = per_request.withColumn(
        "_d",
        F.transform(
            F.sequence(F.lit(0), F.size("_b") - 1),
            lambda i: F.struct(i.cast("bigint").alias("pair_id"), draw(i, 0).alias("r0"), draw(i, 1).alias("r1")),
        ),
    )
    pairs = F.transform("_d", lambda d: F.struct(d["pair_id"].alias("pair_id"), pick(d["r0"]).alias("a"), pick(d["r1"]).alias("b")))
    return draws.select("request_id", F.inline(pairs)).select(
        "request_id", "pair_id",
        F.col("a.lineup").alias("first"), F.col("b.lineup").alias("second"), F.col("a.open_slots").alias("open_slots"),
    )


def cross(first: Column, second: Column, mix: float, seed: int, keys: list[Column]) -> Column:
    """Each slot from ``second`` with probability ``mix``, else from ``first``;
    ``first`` itself when the mix repeats a champion."""
    child = F.transform(
        first,
        lambda x, i: F.when(uniform(seed, "cross", *keys, i) < F.lit(mix), F.element_at(second, i + 1)).otherwise(x),
    )
    checked = F.transform(  # of one child, so that it is worked out once
        F.array(child), lambda c: F.when(F.size(F.array_distinct(c)) < F.size(c), first).otherwise(c)
    )
    return checked[0]


def crossover(pairs: DataFrame, mix: float = 0.5, seed: int = 1234, generation: int = 0) -> DataFrame:
    """One child per pair of parents: ``request_id, pair_id, child``."""
    keys = [F.col("request_id"), F.lit(generation), F.col("pair_id"), F.lit(0)]
    return pairs.select("request_id", "pair_id", cross(F.col("first"), F.col("second"), mix, seed, keys).alias("child"))


def mutate(children: DataFrame, pools: PoolLookup, rate: float = 0.04, seed: int = 1234, generation: int = 0) -> DataFrame:
    """Redraw each open slot with probability ``rate`` from its pool minus the
    champions in the other nine slots (the current one may be drawn again)."""

    def step(acc: Column, s: Column) -> Column:
        current = F.element_at(acc, s + 1)
        avail = F.array_except(pools.slot_pool(s), F.array_remove(acc, current))
        keys = [F.col("request_id"), F.lit(generation), F.col("individual_id"), s]
        new = F.try_element_at(avail, index_below(F.size(avail), seed, "redraw", *keys) + 1)
        hit = uniform(seed, "mutate", *keys) < F.lit(rate)
        return F.when(hit & new.isNotNull(), fill_slot(acc, s, new)).otherwise(acc)

    return children.withColumn("lineup", F.aggregate("open_slots", F.col("lineup"), step))


def offspring(pairs: DataFrame, mix: float, seed: int, generation: int) -> DataFrame:
    """Two crossed children per pair (first x second, then second x first)."""
    base = [F.col("request_id"), F.lit(generation), F.col("pair_id")]
    both = F.array(
        F.struct((F.col("pair_id") * 2).alias("individual_id"), cross(F.col("first"), F.col("second"), mix, seed, base + [F.lit(0)]).alias("lineup")),
        F.struct((F.col("pair_id") * 2 + 1).alias("individual_id"), cross(F.col("second"), F.col("first"), mix, seed, base + [F.lit(1)]).alias("lineup")),
    )
    return pairs.select("request_id", "open_slots", F.inline(both))


def _tournament(rows: DataFrame, seed: int, purpose: str, generation: int, limit: int | None = None) -> DataFrame:
    """Seeded random order per request, disjoint pairs, the fitter of each pair
    kept (the first on ties); an unpaired last row is dropped.

    Each row looks at its neighbour in the order, so rows are sorted once and
    lineups are not gathered again.
    """
    order = _by_request().orderBy(hash64(seed, purpose, F.col("request_id"), F.lit(generation), F.col("individual_id")), F.col("individual_id"))
    fitness = F.struct("fitness")  # compares nulls too
    ranked = rows.withColumns({
        "_rn": F.row_number().over(order) - 1, "_before": F.lag(fitness).over(order), "_after": F.lead(fitness).over(order),
    })
    if limit is not None:
        ranked = ranked.filter(F.col("_rn") < limit - limit % 2)
    wins = F.when(F.col("_rn") % 2 == 0, fitness >= F.col("_after")).otherwise(fitness > F.col("_before"))
    return ranked.filter(wins).select("request_id", *[c for c in rows.columns if c != "request_id"])


def halve_offspring(children: DataFrame, seed: int = 1234, generation: int = 0) -> DataFrame:
    """``floor(n / 2)`` children per request by binary tournaments."""
    return _tournament(children, seed, "halve", generation)


def survive(population: DataFrame, keep: int = 50, seed: int = 1234, generation: int = 0) -> DataFrame:
    """Cut the mature cohort to ``min(keep, floor(m / 2))`` by binary tournaments
    among its first ``2 * keep`` in seeded order; other cohorts pass unchanged."""
    mature = population.filter(F.col("cohort") == MATURE)
    others = population.filter(F.col("cohort") != MATURE)
    survivors = _tournament(mature, seed, "survive", generation, 2 * keep)
    return others.unionByName(survivors.select(*population.columns))


def generation_step(population: DataFrame, generation: int, pools: PoolLookup, scorer: Scorer, config: SearchConfig) -> DataFrame:
    """One generation: breed (roulette, crossover, mutation, scoring, halving),
    copy the non-breeding mature as immature, age, then survive.

    New individuals get ids from ``(generation + 1) * ID_STRIDE``.

    The population is hash-partitioned by request over every core first: a
    population is small in bytes but costly per row, so byte-sized shuffle
    partitions would run a generation in a few tasks. Every per-request window
    and aggregate below reuses this partitioning. The cohort is computed after
    it, so that all cohorts are read from one exchange.
    """
    cols = population.columns
    population = spread_over_cores(population.withColumnRenamed("cohort", "_cohort"), "request_id")
    population = computed_once(population, F.col("_cohort").alias("cohort")).select(*cols)
    split = breeding_split(population, config.share, generation in config.all_breed_generations)
    breeders = split.filter("breeds").drop("breeds")
    copied = split.filter(~F.col("breeds")).drop("breeds")
    pairs = select_parents(breeders, config.seed, generation)
    children = mutate(offspring(pairs, config.mix, config.seed, generation), pools, config.rate, config.seed, generation)
    children = score_population(children, scorer)
    kept = halve_offspring(children, config.seed, generation)
    base = (generation + 1) * ID_STRIDE
    fresh = kept.select("request_id", "individual_id", "lineup", "fitness", "open_slots", F.lit(0).alias("_src")).unionByName(
        copied.select("request_id", "individual_id", "lineup", "fitness", "open_slots", F.lit(1).alias("_src"))
    )
    numbered = fresh.withColumn(
        "individual_id",
        F.lit(base).cast("bigint") + F.row_number().over(_by_request().orderBy("_src", "individual_id")) - 1,
    ).withColumn("cohort", F.lit(IMMATURE)).select(*cols)
    grown = age_cohorts(population.unionByName(numbered))
    return survive(grown, config.keep, config.seed, generation)


def top_solutions(population: DataFrame, k: int = 100) -> DataFrame:
    """The fittest ``k`` of the mature and toBeMature cohorts per request, ranked from 1."""
    pool = population.filter(F.col("cohort").isin(MATURE, TO_BE_MATURE))
    order = _by_request().orderBy(F.col("fitness").desc(), F.col("individual_id"))
    return pool.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select(
        "request_id", "rank", "lineup", "fitness"
    )


def slot_votes(solutions: DataFrame, drafts: DataFrame) -> DataFrame:
    """How often each champion fills each open slot among a request's solutions."""
    opened = solutions.join(drafts.select("request_id", "open_slots"), "request_id")
    picks = opened.select("request_id", F.explode("open_slots").alias("slot"), "lineup").select(
        "request_id", F.col("slot").cast("int").alias("slot"), F.element_at("lineup", F.col("slot") + 1).alias("champion_id")
    )
    return picks.groupBy("request_id", "slot", "champion_id").agg(F.count(F.lit(1)).alias("votes"))
