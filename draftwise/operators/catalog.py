"""The champion catalog: validation, trait decoding and in-plan lookups.

Each champion has five ability strings ``p, q, w, e, r`` of ten 0/1 flags:
damage, escape, regeneration, mana, shield, buff, debuff, hard control, soft
control and cooldown reduction. Decoded traits are 50 ints with index
``10 * ability + flag``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABILITIES = ("p", "q", "w", "e", "r")
N_FLAGS = 10
TRAIT_PATTERN = "^[01]{10}$"


def _first_bad_ability() -> Column:
    checks = [
        F.when(F.col(a).isNull() | ~F.col(a).rlike(TRAIT_PATTERN), F.lit(a))
        for a in ABILITIES
    ]
    return F.coalesce(*checks)


def validate_catalog(champions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into decoded champions and a quarantine.

    Returns ``(catalog, quarantine)``: ``catalog`` has ``champion_id, name,
    traits array<int>`` (50 digits of p, q, w, e, r in order, leading zeros
    kept); ``quarantine`` has the raw row and ``reason`` naming the first
    ability whose string is null, not ten characters or not all 0/1.
    """
    checked = champions.withColumn("_bad", _first_bad_ability())
    catalog = checked.filter(F.col("_bad").isNull()).select(
        F.col("champion_id").cast("int").alias("champion_id"),
        "name",
        F.transform(
            F.split(F.concat(*[F.col(a) for a in ABILITIES]), ""), lambda c: c.cast("int")
        ).alias("traits"),
    )
    quarantine = checked.filter(F.col("_bad").isNotNull()).select(
        *champions.columns, F.concat(F.lit("bad_trait:"), F.col("_bad")).alias("reason")
    )
    return catalog, quarantine


def load_catalog(champions: DataFrame) -> DataFrame:
    """Valid champions only: ``champion_id, name, traits``."""
    return validate_catalog(champions)[0]


def int_array(values) -> Column:
    """An ``array<int>`` literal of any length."""
    return F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<int>")


class TraitLookup:
    """Trait flags of valid champions, inlined into plans as literal maps.

    The catalog has one row per playable champion and grows with the game's
    design, not with the games played, so it is read whole. Lookups are plain
    map expressions evaluated inside each task: no join, no shuffle of wide
    feature rows. Each literal is built once, as JSON text that Spark parses
    while it plans, and reused by every expression that needs it.
    """

    def __init__(self, catalog: DataFrame):
        rows = catalog.select("champion_id", "traits").collect()
        self.ids = sorted(int(r["champion_id"]) for r in rows)
        self._digits = {int(r["champion_id"]): "".join(str(int(d)) for d in r["traits"]) for r in rows}
        self._cache: dict[str, Column] = {}

    def _map(self, name: str, values: Callable[[str], list[int]], value_type: str) -> Column:
        """A literal map of champion id to the values made from its 50 digits."""
        if name not in self._cache:
            entries = json.dumps([{"key": c, "value": values(self._digits[c])} for c in self.ids])
            self._cache[name] = F.map_from_entries(F.from_json(F.lit(entries), f"array<struct<key:int,value:{value_type}>>"))
        return self._cache[name]

    def traits(self) -> list[list[int]]:
        """The 50 trait flags of every valid champion, in the order of ``ids``."""
        return [[int(d) for d in self._digits[c]] for c in self.ids]

    def known_array(self) -> Column:
        """``array<int>`` of the valid champion ids."""
        if "known" not in self._cache:
            self._cache["known"] = int_array(self.ids)
        return self._cache["known"]

    def is_known(self, champion_id: Column) -> Column:
        return F.array_contains(self.known_array(), champion_id)

    def all_known(self, columns: Iterable[str]) -> Column:
        """Whether all of these columns hold valid champions, looked up in a hash set; for tables of games."""
        if not self.ids:
            return F.lit(False)
        return F.expr(f"coalesce(forall(array({', '.join(columns)}), x -> x IN ({', '.join(map(str, self.ids))})), false)")

    def traits_map(self) -> Column:
        """``map<int, array<double>>`` of champion id to its 50 trait flags."""
        return self._map("traits", lambda digits: [int(d) for d in digits], "array<double>")

    def flag_counts_map(self) -> Column:
        """``map<int, array<int>>`` of champion id to its ten per-flag ability counts (each 0-5)."""
        count = lambda digits: [digits[f::N_FLAGS].count("1") for f in range(N_FLAGS)]
        return self._map("flag_counts", count, "array<int>")

    def features(self, lineup: Column) -> Column:
        """500 doubles: the ten champions' 50 traits in lineup order.

        Index ``50 * slot + 10 * ability + flag``. Every element of ``lineup``
        must be a known champion; callers filter first.
        """
        m = self.traits_map()
        return F.flatten(F.transform(lineup, lambda x: F.element_at(m, x)))

    def flag_counts(self, champion_id: Column) -> Column:
        """Per-flag ability counts (ten ints, 0-5) of one champion."""
        return F.element_at(self.flag_counts_map(), champion_id)


def known_ids(champions: DataFrame) -> list[int]:
    """Sorted non-null champion ids of a catalog table."""
    rows = champions.select(F.col("champion_id").cast("int")).filter("champion_id IS NOT NULL").distinct().collect()
    return sorted(int(r[0]) for r in rows)
