"""Training examples, splits and samples for the win models.

Features are built just before they are needed, inside each task, from the
ten champion ids of a row and the inlined trait lookup: rows are shuffled as
ten ids, never as 500 doubles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions.hashing import uniform
from draftwise.functions.materialize import computed_once
from draftwise.functions.slots import FAIL_COLUMNS, SLOT_COLUMNS, WIN_COLUMNS, lineup_from_match
from draftwise.operators.catalog import N_FLAGS, TraitLookup
from draftwise.operators.ordering import global_rank

TASK_ROWS = 250_000  # examples that one task of a fit reads at most, about


def usable_matches(matches: DataFrame, lookup: TraitLookup) -> tuple[DataFrame, DataFrame]:
    """Split match rows into those whose ten slots are all valid catalog champions
    and a quarantine naming the first null or unknown slot value."""
    lineup = lineup_from_match()
    ok = lookup.all_known(SLOT_COLUMNS)
    used = matches.filter(ok)
    first_bad = F.try_element_at(F.filter(lineup, lambda x: x.isNull() | ~lookup.is_known(x)), F.lit(1))
    quarantine = matches.filter(~ok).select(
        *matches.columns,
        F.when(F.exists(lineup, lambda x: x.isNull()), F.lit("null_slot"))
        .otherwise(F.concat(F.lit("unknown_champion:"), first_bad.cast("string")))
        .alias("reason"),
    )
    return used, quarantine


def mirrored_lineups(used: DataFrame, *more: str) -> DataFrame:
    """Two rows per match row: winners first with label 1.0, losers first with 0.0. Keeps ``more`` columns."""
    both = F.array(
        F.struct(F.lit(1.0).alias("label"), F.array(*[F.col(c) for c in SLOT_COLUMNS]).alias("lineup")),
        F.struct(F.lit(0.0).alias("label"), F.array(*[F.col(c) for c in FAIL_COLUMNS + WIN_COLUMNS]).alias("lineup")),
    )
    return used.select("game_id", *more, F.inline(both))


def training_examples(matches: DataFrame, lookup: TraitLookup) -> tuple[DataFrame, DataFrame]:
    """Mirrored examples ``game_id, label, features array<double>(500)`` and the quarantine."""
    used, quarantine = usable_matches(matches, lookup)
    examples = mirrored_lineups(used).select("game_id", "label", lookup.features(F.col("lineup")).alias("features"))
    return examples, quarantine


def packed_flags(lookup: TraitLookup):
    """A function of lineups that gives their 500 features as bits, whole batches at a time."""
    known, traits = np.array(lookup.ids, np.int64), np.array(lookup.traits(), np.uint8).reshape(-1, 50)

    @F.arrow_udf("binary")
    def flags(lineups: pa.Array) -> pa.Array:
        champions = np.searchsorted(known, lineups.flatten().to_numpy(zero_copy_only=False))
        bits = np.packbits(traits[champions].reshape(len(lineups), 500), axis=1)
        return pa.array([row.tobytes() for row in bits], pa.binary())

    return flags


def spread_examples(used: DataFrame, lookup: TraitLookup) -> DataFrame:
    """Mirrored examples ``label, features`` over every core and in random order, for a fit.

    ``flags`` has the same features as bits. Rows are spread as ten ids; what is
    wanted of both is built where it is used. Large inputs are spread over more
    tasks, so that each reads a bounded part in every pass of a fit.
    """
    tasks = max(used.sparkSession.sparkContext.defaultParallelism, 2 * used.count() // TASK_ROWS)
    lineups = mirrored_lineups(used).select("label", "lineup").repartition(tasks)
    lineups = lineups.sortWithinPartitions(F.xxhash64("lineup"))
    return lineups.select(
        "label", lookup.features(F.col("lineup")).alias("features"), packed_flags(lookup)(F.col("lineup")).alias("flags")
    )


def split_part(game_id, weights: tuple[float, float] = (0.8, 0.2), seed: int = 1234):
    """``'train'`` or ``'test'`` from a hash of the game id and seed only."""
    train_share = weights[0] / (weights[0] + weights[1])
    return F.when(uniform(seed, "split", game_id) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(examples: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 1234) -> DataFrame:
    """Tag every example with its part; all examples of a game share it."""
    return examples.withColumn("part", split_part(F.col("game_id"), weights, seed))


def capped_sample(rows: DataFrame, n: int = 30000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` rows, chosen by a seeded hash of each row.

    The sample holds the rows of least hash (content breaks hash ties, and
    identical rows are interchangeable). The row count tells under which hash
    slightly more than ``n`` rows lie, and only those are sorted and ranked.
    Should too few lie there, the bound is raised; it never changes which rows
    are chosen. Ranks are distributed, so no task holds the whole sample.
    """
    total = rows.count()
    if total <= n:
        return rows
    cols, wanted = rows.columns, n + 6 * math.sqrt(n) + 10
    keyed = rows.withColumn("_k", uniform(seed, "sample", *[F.col(c) for c in cols]))
    while True:
        near = keyed.filter(F.col("_k") < wanted / total) if wanted < total else keyed
        sample = global_rank(near, ["_k", *cols], "_rank").filter(F.col("_rank") <= n).drop("_k", "_rank")
        if wanted >= total or sample.count() == n:
            return sample
        wanted *= 2


def trait_flag_sides(used: DataFrame, lookup: TraitLookup) -> DataFrame:
    """Per used match row and flag, each side's advantage: ``flag, diff, won``.

    A side's count for flag f is the number of its five champions' abilities
    with f set; the per-champion counts come from the inlined catalog.
    """

    def side_counts(cols):
        arrays = F.array(*[lookup.flag_counts(F.col(c)) for c in cols])
        zeros = F.array_repeat(F.lit(0), N_FLAGS)
        return F.aggregate(arrays, zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))

    diffs = computed_once(used, F.zip_with(side_counts(WIN_COLUMNS), side_counts(FAIL_COLUMNS), lambda a, b: a - b).alias("_d"))
    sides = F.flatten(
        F.transform(
            F.col("_d"),
            lambda d, f: F.array(
                F.struct(f.alias("flag"), d.alias("diff"), F.lit(True).alias("won")),
                F.struct(f.alias("flag"), (-d).alias("diff"), F.lit(False).alias("won")),
            ),
        )
    )
    return diffs.select(F.inline(sides))


def trait_flag_win_rates(matches: DataFrame, lookup: TraitLookup) -> DataFrame:
    """Win rate of a side by its advantage in each trait flag over the other side."""
    used, _ = usable_matches(matches, lookup)
    return (
        trait_flag_sides(used, lookup)
        .groupBy("flag", "diff")
        .agg(F.count(F.lit(1)).alias("sides"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("sides"))
    )


def one_hot(df: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """One-hot encode string columns, categories in code-point order, last dropped.

    Each ``<col>_vec`` is an ``array<double>`` of length categories - 1. The
    category lists are learned by ``StringIndexer`` (one distinct aggregate
    per column); encoding is a per-row expression.
    """
    idx_cols = [f"_{c}_idx" for c in cols]
    vec_cols = [f"_{c}_ohe" for c in cols]
    indexer = StringIndexer(inputCols=cols, outputCols=idx_cols, stringOrderType="alphabetAsc", handleInvalid="error")
    indexed = indexer.fit(df).transform(df)
    encoded = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True).fit(indexed).transform(indexed)
    return encoded.select(key, *[vector_to_array(F.col(v)).alias(f"{c}_vec") for c, v in zip(cols, vec_cols)])
