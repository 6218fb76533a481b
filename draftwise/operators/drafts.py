"""Lineup requests: validation, open roles, candidates, recommendations and
exhaustive completion.

Role pools and the catalog hold champions, not games, so they stay small
however many games there are and are inlined into plans as literals:
candidate lists are generated inside each task from the draft's own row, with
no join against the pools and no shuffle of the drafts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions.slots import OPEN, ROLES
from draftwise.operators.catalog import TraitLookup
from draftwise.operators.models import Scorer, spread_over_cores


class PoolLookup:
    """Each role's champion pool (catalog champions only), sorted ascending,
    inlined as literal arrays built once."""

    def __init__(self, pools: DataFrame, lookup: TraitLookup):
        known = pools.filter(F.col("role").isin(*ROLES) & lookup.is_known(F.col("champion_id").cast("int")))
        rows = known.select("role", F.col("champion_id").cast("int").alias("champion_id")).distinct().collect()
        self.by_role = {r: sorted(x["champion_id"] for x in rows if x["role"] == r) for r in ROLES}
        pools = json.dumps([self.by_role[r] for r in ROLES])
        self._by_slot = F.from_json(F.lit(pools), "array<array<int>>")
        self._by_name = F.map_from_arrays(F.array(*map(F.lit, ROLES)), self._by_slot)

    def role_pool(self, role: Column) -> Column:
        """``array<int>`` pool of a role name column."""
        return F.element_at(self._by_name, role)

    def slot_pool(self, slot: Column) -> Column:
        """Pool of slot ``s``: the pool of role ``s mod 5``."""
        return F.element_at(self._by_slot, (slot % 5) + 1)

    def _unions(self) -> Column:
        """Every set of roles with the champions that can play any of them."""
        roles = [[r for r in range(len(ROLES)) if mask >> r & 1] for mask in range(1, 1 << len(ROLES))]
        unions = [{"roles": some, "members": sorted({c for r in some for c in self.by_role[ROLES[r]]})} for some in roles]
        return F.from_json(F.lit(json.dumps(unions)), "array<struct<roles:array<int>,members:array<int>>>")

    def _spare(self, union: Column, lineup: Column, slots: Column) -> Column:
        """How many more free champions a set of roles has than slots to fill."""
        needed = F.size(F.filter(slots, lambda s: F.array_contains(union["roles"], s % 5)))
        return F.when(needed > 0, F.size(F.array_except(union["members"], lineup)) - needed)

    def can_fill(self, lineup: Column, slots: Column) -> Column:
        """Whether the open slots can all be filled with different champions.

        By the marriage theorem they can if no set of roles has fewer free
        champions than slots, so no filling needs to be tried.
        """
        return F.forall(self._unions(), lambda u: F.coalesce(self._spare(u, lineup, slots) >= 0, F.lit(True)))

    def needed_later(self, lineup: Column, slots: Column) -> Column:
        """Champions that the open slots ``slots`` cannot spare: all of a set of roles that has just enough."""
        tight = F.filter(self._unions(), lambda u: self._spare(u, lineup, slots) == 0)
        return F.flatten(F.transform(tight, lambda u: u["members"]))


def draft_validation(drafts: DataFrame, known: list[int], *more: str) -> DataFrame:
    """Classify every request: ``valid``, ``kind`` (complete, last_pick, search) and ``reason``.
    Keeps ``more`` columns.

    Checks run in order: null_lineup, wrong_length, null_element, unknown_id
    (a non-zero id not in the catalog table), repeated_champion.
    """
    lineup = F.col("lineup")
    nonzero = F.filter(lineup, lambda x: x != OPEN)
    reason = (
        F.when(lineup.isNull(), F.lit("null_lineup"))
        .when(F.size(lineup) != 10, F.lit("wrong_length"))
        .when(F.exists(lineup, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(nonzero, lambda x: ~x.isin(known)) if known else F.size(nonzero) > 0, F.lit("unknown_id"))
        .when(F.size(F.array_distinct(nonzero)) < F.size(nonzero), F.lit("repeated_champion"))
    )
    n_open = F.size(F.filter(lineup, lambda x: x == OPEN))
    own_open = F.size(F.filter(F.slice(lineup, 1, 5), lambda x: x == OPEN))
    kind = (
        F.when(n_open == 0, F.lit("complete"))
        .when((n_open == 1) & (own_open == 1), F.lit("last_pick"))
        .otherwise(F.lit("search"))
    )
    return drafts.select(
        "request_id",
        reason.isNull().alias("valid"),
        F.when(reason.isNull(), kind).alias("kind"),
        reason.alias("reason"),
        *more,
    )


def open_role(drafts: DataFrame) -> DataFrame:
    """Role of the first open own slot (``''`` when none) for each non-null lineup."""
    pos = F.array_position(F.slice(F.col("lineup"), 1, 5), OPEN)
    roles = F.array(*[F.lit(r) for r in ROLES])
    return drafts.filter(F.col("lineup").isNotNull()).select(
        "request_id", F.when(pos > 0, F.element_at(roles, pos.cast("int"))).otherwise(F.lit("")).alias("role")
    )


def last_pick_drafts(drafts: DataFrame, lookup: TraitLookup, *more: str) -> DataFrame:
    """Drafts with ten non-null elements, exactly one 0, in slots 0-4, and
    valid catalog champions elsewhere; adds ``open_slot`` (0-4) and ``role``
    and keeps ``more`` columns."""
    lineup = F.col("lineup")
    ok = (
        lineup.isNotNull()
        & (F.size(lineup) == 10)
        & F.forall(lineup, lambda x: x.isNotNull())
        & (F.size(F.filter(lineup, lambda x: x == OPEN)) == 1)
        & (F.array_position(F.slice(lineup, 1, 5), OPEN) > 0)
        & F.forall(F.filter(lineup, lambda x: x != OPEN), lambda x: lookup.is_known(x))
    )
    slot = (F.array_position(lineup, OPEN) - 1).cast("int")
    roles = F.array(*[F.lit(r) for r in ROLES])
    return drafts.filter(ok).select(
        "request_id", "lineup", slot.alias("open_slot"), F.element_at(roles, slot + 1).alias("role"), *more
    )


def draft_candidates(drafts: DataFrame, lookup: TraitLookup, pools: PoolLookup, *more: str) -> DataFrame:
    """Eligible champions for each last-pick draft: in the open role's pool and
    not already in the lineup. Keeps ``lineup`` and ``open_slot`` for scoring,
    and ``more`` columns."""
    d = last_pick_drafts(drafts, lookup, *more)
    eligible = F.array_except(pools.role_pool(F.col("role")), F.col("lineup"))
    return d.select("request_id", "lineup", "open_slot", "role", *more, F.explode(eligible).alias("champion_id"))


def fill_slot(lineup: Column, slot: Column, champion: Column) -> Column:
    """The lineup with position ``slot`` (0-based) set to ``champion``."""
    return F.transform(lineup, lambda x, i: F.when(i == slot, champion).otherwise(x))


def filled_candidates(drafts: DataFrame, lookup: TraitLookup, pools: PoolLookup, *more: str) -> DataFrame:
    """Every candidate with the lineup it completes; drafts are spread by request before they fan out."""
    cands = draft_candidates(spread_over_cores(drafts, "request_id"), lookup, pools, *more)
    return cands.withColumn("lineup", fill_slot(F.col("lineup"), F.col("open_slot"), F.col("champion_id")))


def recommend_last_pick(drafts: DataFrame, lookup: TraitLookup, pools: PoolLookup, scorer: Scorer) -> DataFrame:
    """Best eligible champion for each last-pick draft, ties to the lowest id.

    All candidates of all drafts are scored in one stage; the best is a
    ``max`` of ``(probability, -champion_id)`` per request.
    """
    best = scorer(filled_candidates(drafts, lookup, pools)).groupBy("request_id", "role").agg(
        F.max(F.struct(F.col("win_probability").alias("p"), (-F.col("champion_id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "request_id", "role", (-F.col("b.neg_id")).cast("int").alias("champion_id"), F.col("b.p").alias("win_probability")
    )


def recommend_player_pick(
    drafts: DataFrame, players: DataFrame, points: DataFrame, lookup: TraitLookup, pools: PoolLookup, scorer: Scorer
) -> DataFrame:
    """Best champion for each last-pick draft among those its player has points on, ties to the lowest id.

    ``players`` names the ``summoner_id`` of a request, ``points`` has one row
    per player and champion. A player's points travel as one map, which holds
    catalog champions only, so drafts join before they fan out into candidates.
    """
    known = points.where((F.col("points") > 0) & lookup.is_known(F.col("champion_id")))
    owned = known.groupBy("summoner_id").agg(
        F.map_from_entries(F.collect_list(F.struct("champion_id", "points"))).alias("_owned")
    )
    asked = drafts.join(players.select("request_id", "summoner_id"), "request_id").join(owned, "summoner_id")
    cands = filled_candidates(asked, lookup, pools, "summoner_id", "_owned")
    cands = cands.withColumn("points", F.try_element_at("_owned", F.col("champion_id"))).drop("_owned").where("points > 0")
    best = scorer(cands).groupBy("request_id", "summoner_id", "role").agg(
        F.max(F.struct("win_probability", (-F.col("champion_id")).alias("neg_id"), "points")).alias("b"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(
        "request_id", "summoner_id", "role", (-F.col("b.neg_id")).cast("int").alias("champion_id"), "b.points",
        "b.win_probability", "n_candidates",
    )


def candidate_ranking(drafts: DataFrame, lookup: TraitLookup, pools: PoolLookup, scorer: Scorer, k: int = 5) -> DataFrame:
    """The ``k`` best eligible champions of each last-pick draft, ranked from 1.

    Ranking is by win probability, ties to the lower champion id; the window
    is partitioned by request and sees at most one role pool of rows.
    """
    cands = filled_candidates(drafts, lookup, pools)
    order = Window.partitionBy("request_id").orderBy(F.col("win_probability").desc(), F.col("champion_id"))
    return (
        scorer(cands)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("request_id", "rank", "role", "champion_id", "win_probability")
    )


def search_drafts(drafts: DataFrame, lookup: TraitLookup) -> DataFrame:
    """Drafts with ten non-null elements, at least one 0, and distinct valid
    catalog champions elsewhere; adds ``open_slots`` (0-based indexes)."""
    lineup = F.col("lineup")
    fixed = F.filter(lineup, lambda x: x != OPEN)
    ok = (
        lineup.isNotNull()
        & (F.size(lineup) == 10)
        & F.forall(lineup, lambda x: x.isNotNull())
        & F.exists(lineup, lambda x: x == OPEN)
        & F.forall(fixed, lambda x: lookup.is_known(x))
        & (F.size(F.array_distinct(fixed)) == F.size(fixed))
    )
    open_slots = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda i: F.try_element_at(lineup, i + 1) == OPEN)
    return drafts.filter(ok).select("request_id", "lineup", open_slots.alias("open_slots"))


def complete_drafts(drafts: DataFrame, lookup: TraitLookup) -> DataFrame:
    """Drafts whose ten elements are all non-null valid catalog champions."""
    lineup = F.col("lineup")
    ok = lineup.isNotNull() & (F.size(lineup) == 10) & F.forall(lineup, lambda x: x.isNotNull() & lookup.is_known(x))
    return drafts.filter(ok).select("request_id", "lineup")


def exhaustive_completions(drafts: DataFrame, lookup: TraitLookup, pools: PoolLookup, max_open: int = 2) -> DataFrame:
    """Every completion of search drafts with 1..``max_open`` open slots.

    Open slots are filled in slot order from their pools with no champion
    twice. Drafts are spread by request, and completions are generated from
    each draft's row by nested explodes of the inlined pools, without a join.
    """
    rows = search_drafts(spread_over_cores(drafts, "request_id"), lookup).filter(F.size("open_slots") <= max_open)
    for k in range(max_open):
        slot = F.try_element_at(F.col("open_slots"), F.lit(k + 1))
        choices = F.array_except(pools.slot_pool(slot), F.col("lineup"))
        rows = rows.select(
            "request_id", "open_slots", "lineup",
            F.explode(F.when(slot.isNotNull(), choices).otherwise(F.array(F.lit(OPEN)))).alias("_c"),
        )
        filled = F.when(slot.isNotNull(), fill_slot(F.col("lineup"), slot, F.col("_c"))).otherwise(F.col("lineup"))
        rows = rows.select("request_id", "open_slots", filled.alias("lineup"))
    return rows.select("request_id", "lineup")


def best_completion(completions: DataFrame, scorer: Scorer) -> DataFrame:
    """Highest-scoring completion per request (ties: smallest lineup) and the number scored."""
    scored = scorer(completions)
    return scored.groupBy("request_id").agg(
        F.max(F.struct(F.col("win_probability").alias("p"), F.transform("lineup", lambda x: -x).alias("neg"))).alias("b"),
        F.count(F.lit(1)).alias("n_completions"),
    ).select(
        "request_id",
        F.transform("b.neg", lambda x: -x).alias("lineup"),
        F.col("b.p").alias("win_probability"),
        "n_completions",
    )
