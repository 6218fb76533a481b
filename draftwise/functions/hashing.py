"""Seeded, partitioning-independent random draws.

``rand(seed)`` depends on how rows are partitioned, so every random choice in
the library is derived from a 64-bit hash of a seed and the identity of the
row (request, individual, slot, purpose). The same seed and input give the
same draws on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 52


def hash64(seed: int, purpose: str, *keys: Column) -> Column:
    """Signed 64-bit xxHash of the seed, a purpose tag and key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw in [0, 1) from the row identity."""
    return F.pmod(hash64(seed, purpose, *keys), F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def index_below(n: Column, seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform integer in [0, n) from the row identity (null when n is 0)."""
    return F.when(n > 0, F.pmod(hash64(seed, purpose, *keys), n.cast("bigint")).cast("int"))
