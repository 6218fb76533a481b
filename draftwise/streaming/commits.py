"""A keyed table kept as per-micro-batch commits, merged when read.

Each micro-batch writes its rows to a fresh folder and then appends
``(batch_id, path)`` to the table's ``_commits`` log. A replayed batch (after a
failure) writes the same rows again under a new folder; readers take one
commit per batch id, so replays never duplicate rows. Reading the table
merges all commits by key (``max_by`` on the ordering columns), which is the
upsert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def commit(df: DataFrame, root: str, batch_id: int) -> None:
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/batch={batch_id:010d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(int(batch_id), path)], "batch_id bigint, path string").write.mode("append").parquet(
        f"{root.rstrip('/')}/_commits"
    )


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_base(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """The newest compacted base covering only batches before ``before``: ``(upto, path)``."""
    bases = _log(spark, f"{root.rstrip('/')}/_bases")
    if bases is None:
        return None
    if before is not None:
        bases = bases.filter(F.col("upto") < before)
    rows = bases.orderBy(F.col("upto").desc(), F.col("path").desc()).limit(1).collect()
    return (int(rows[0]["upto"]), rows[0]["path"]) if rows else None


def committed_paths(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders holding the table as of the batches before ``before`` (all when None):
    the newest compacted base, then one commit per later batch id."""
    log = _log(spark, f"{root.rstrip('/')}/_commits")
    if log is None:
        return []
    base = latest_base(spark, root, before)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    if base is not None:
        log = log.filter(F.col("batch_id") > base[0])
    paths = [r[0] for r in log.groupBy("batch_id").agg(F.max("path").alias("p")).orderBy("batch_id").select("p").collect()]
    return ([base[1]] if base is not None else []) + paths


def read_commits(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    paths = committed_paths(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, schema: str, keys: list[str], order: list[str]) -> str | None:
    """Merge every committed batch into one base folder (one row per key).

    Later reads start from the base, so the work of a micro-batch no longer
    grows with the number of earlier batches. Commits stay in place; the base
    only shortcuts them. Returns the base folder, or None when nothing is
    committed.
    """
    log = _log(spark, f"{root.rstrip('/')}/_commits")
    if log is None:
        return None
    upto = log.agg(F.max("batch_id")).collect()[0][0]
    merged = merge_latest(read_commits(spark, root, schema, before=upto + 1), keys, order)
    path = f"{root.rstrip('/')}/base={upto:010d}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(int(upto), path)], "upto bigint, path string").write.mode("append").parquet(
        f"{root.rstrip('/')}/_bases"
    )
    return path


def merge_latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (partial aggregate)."""
    value_cols = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order])).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in value_cols])
