"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_of_millis(epoch_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(_MILLIS_PER_DAY)).cast("int"))
