"""Slot layout of a lineup and of a match row.

A lineup holds ten champion ids in slot order: the own (or winning) side's
top, jungle, mid, bottom and support, then the other side in the same order.
``0`` marks an open slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role names in slot order; slot s has role ROLES[s % 5].
ROLES = ("top", "jug", "mid", "bot", "sup")

# Match-table columns in slot order: the winning side, then the losing side.
WIN_COLUMNS = tuple(f"win_{r}" for r in ROLES)
FAIL_COLUMNS = tuple(f"fail_{r}" for r in ROLES)
SLOT_COLUMNS = WIN_COLUMNS + FAIL_COLUMNS

OPEN = 0


def lineup_from_match(won_first: bool = True) -> Column:
    """The ten slot columns of a match row as an ``array<int>`` lineup."""
    cols = SLOT_COLUMNS if won_first else FAIL_COLUMNS + WIN_COLUMNS
    return F.array(*[F.col(c) for c in cols])


def pick_structs() -> Column:
    """An array of ten ``(slot, role, won, champion_id)`` structs, one per slot column."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.lit(ROLES[i % 5]).alias("role"),
                F.lit(i < 5).alias("won"),
                F.col(c).alias("champion_id"),
            )
            for i, c in enumerate(SLOT_COLUMNS)
        ]
    )

