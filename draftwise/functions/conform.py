"""Conforming loosely typed input to a declared schema in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, spec: dict[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast columns: ``{target: (source, type)}``.

    Columns not named are dropped. Values that do not convert become null
    (``try_cast``) instead of failing the job.
    """
    return df.select(*[F.expr(f"try_cast(`{src}` AS {typ})").alias(name) for name, (src, typ) in spec.items()])


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct values of the key columns."""
    return df.select(*keys).distinct()
