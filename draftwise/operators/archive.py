"""Cleaning the match archive: one trustworthy row per game, the rest quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions.slots import SLOT_COLUMNS, lineup_from_match
from draftwise.operators.catalog import known_ids


def clean_match_archive(matches: DataFrame, champions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce the archive to one row per game and quarantine the rest.

    A row is sound when its ten slots are non-null catalog ids and all
    distinct. A game is kept when all its rows are sound and identical; it
    then gives one of them. Every row of any other game goes to the
    quarantine with ``reason``: its own defect (``bad_slot`` or
    ``repeated_champion``), or ``conflict`` when the row is sound but the game
    is not.

    Catalog membership is an in-set test against the bounded catalog ids, so
    soundness is a per-row expression. The per-game check is a partial
    aggregate (count of unsound rows, min and max of the row), combined
    map-side even when one game id repeats many times; the quarantine is a
    semi join of the rows to the rejected game ids.
    """
    ids = known_ids(champions)
    lineup = lineup_from_match()
    checked = matches.withColumn(
        "_defect",
        F.when(
            ~F.forall(lineup, lambda x: x.isNotNull() & x.isin(ids)) if ids else F.lit(True),
            F.lit("bad_slot"),
        ).when(F.size(F.array_distinct(lineup)) < 10, F.lit("repeated_champion")),
    )
    full_row = F.struct(*[F.col(c) for c in SLOT_COLUMNS])
    games = checked.groupBy("game_id").agg(
        F.count_if(F.col("_defect").isNotNull()).alias("_bad_rows"),
        F.min(full_row).alias("_lo"),
        F.max(full_row).alias("_hi"),
    )
    sound = (F.col("_bad_rows") == 0) & (F.col("_lo") == F.col("_hi"))
    kept = games.filter(sound).select("game_id", *[F.col(f"_lo.{c}").alias(c) for c in SLOT_COLUMNS])
    rejected_ids = games.filter(~sound).select("game_id")
    quarantine = checked.join(rejected_ids, "game_id", "left_semi").select(
        *matches.columns, F.coalesce(F.col("_defect"), F.lit("conflict")).alias("reason")
    )
    return kept, quarantine
