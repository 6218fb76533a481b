"""Keeping expensive per-row values computed once."""

from __future__ import annotations

from pyspark.sql import functions as F


def computed_once(df, *exprs):
    """Add expensive columns (such as parsed JSON) so that they are evaluated once per row.

    Catalyst pushes filters below projections and substitutes the projected
    expressions into them, which re-evaluates a parse once per reference. A
    one-element generator keeps the computed values as real columns: filters
    on columns derived from them stop above it.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))
