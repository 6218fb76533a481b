"""Match rows as picks and side lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions.slots import FAIL_COLUMNS, ROLES, SLOT_COLUMNS, WIN_COLUMNS, pick_structs


def to_picks(matches: DataFrame, keep: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """Ten pick rows per match row: the ``keep`` columns, ``slot, role, won, champion_id``.

    Slots 0-4 are the winning side (``won`` true), 5-9 the losing side. Null
    slots are kept, and repeated match rows give their picks again. One scan
    and a generator, no union of ten projections.
    """
    return matches.select(*keep, F.inline(pick_structs())).select(*keep, "slot", "role", "won", "champion_id")


def side_lineups(matches: DataFrame, won: bool = True) -> DataFrame:
    """One side's five champions per match row, nulls and repeats kept."""
    cols = WIN_COLUMNS if won else FAIL_COLUMNS
    return matches.select("game_id", *[F.col(c).alias(r) for c, r in zip(cols, ROLES)])


def from_picks(picks: DataFrame) -> DataFrame:
    """Pivot pick rows back to match rows, one per ``(game_id, row_id)``.

    ``picks`` must carry a ``row_id`` that tells repeated match rows apart.
    """
    aggs = [F.max(F.when(F.col("slot") == i, F.col("champion_id"))).alias(c) for i, c in enumerate(SLOT_COLUMNS)]
    return picks.groupBy("game_id", "row_id").agg(*aggs)
