"""Dated snapshots and keyed upserts over Parquet tables.

Snapshots are partitioned by ``run_date``; a rerun of the same date replaces
that date for readers (newest recorded attempt wins). Upserts rewrite the target
as a new version folder, so a failed run never leaves a half-written table
behind and readers keep the last complete version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def snapshot_name(run_date: dt.date, kind: str) -> str:
    """Folder name of an ingest snapshot: unpadded ``Y_M_D_kind``."""
    return f"{run_date.year}_{run_date.month}_{run_date.day}_{kind}"


def write_snapshot(df: DataFrame, root: str, kind: str, run_date: dt.date | str) -> str:
    """Write ``df`` as the ``run_date`` snapshot of ``root/kind``; returns its folder.

    Each write goes to a new attempt folder ``run_date=<date>/attempt=<id>`` and
    is then recorded in ``_manifest``. The catalog table ``snapshot_table(root, kind)``
    has a partition per date, which moves to the newest attempt. So a rerun of
    a date replaces it for every reader without deleting anything, and a failed
    write is never visible.
    """
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    base = f"{root.rstrip('/')}/{kind}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{base}/run_date={run_date.isoformat()}/attempt={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    df.sparkSession.createDataFrame([(run_date.isoformat(), path)], "run_date string, path string").write.mode(
        "append"
    ).parquet(f"{base}/_manifest")
    open_snapshots(df.sparkSession, root, kind, run_date.isoformat())
    return path


def snapshot_table(root: str, kind: str) -> str:
    """Name of the catalog table over the snapshots of ``root/kind``."""
    return f"{kind}_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:8]}".lower()


def open_snapshots(spark: SparkSession, root: str, kind: str, run_date: str | None = None) -> DataFrame:
    """The catalog table over the newest attempt of each date, with a ``run_date`` column.

    A catalog that does not know the table yet learns all its dates; otherwise
    only ``run_date``, or every date without one, is brought up to date.
    """
    base, name = f"{root.rstrip('/')}/{kind}", snapshot_table(root, kind)
    latest = _newest_attempts(spark, base)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(max(latest.values())).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}, run_date date) USING parquet PARTITIONED BY (run_date) LOCATION '{base}'")
        run_date = None
    for date in [run_date] if run_date else latest:
        part = f"PARTITION (run_date = date'{date}')"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{latest[date]}'")
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{latest[date]}'")
    return spark.table(name)


def _newest_attempts(spark: SparkSession, base: str) -> dict[str, str]:
    """The folder of the newest recorded attempt of each run date."""
    manifest = spark.read.parquet(f"{base}/_manifest")
    return {r["run_date"]: r["path"] for r in manifest.groupBy("run_date").agg(F.max("path").alias("path")).collect()}


def read_snapshot(spark: SparkSession, root: str, kind: str, run_date: dt.date | str | None = None) -> DataFrame:
    """The newest attempt of each run date (or of one date), with a ``run_date`` column."""
    base = f"{root.rstrip('/')}/{kind}"
    parts = [
        spark.read.parquet(path).withColumn("run_date", F.lit(date).cast("date"))
        for date, path in sorted(_newest_attempts(spark, base).items())
        if run_date is None or date == str(run_date)
    ]
    if not parts:
        raise FileNotFoundError(f"no snapshot of {base}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_by_key(spark: SparkSession, table_root: str, updates: DataFrame, keys: list[str]) -> str:
    """Replace rows of ``table_root`` whose key appears in ``updates``; add the rest.

    The table lives in version folders ``table_root/v=<id>``; the current version
    is the newest folder listed in ``table_root/_versions``. Existing rows whose
    key is updated are removed with an anti join on the key (a shuffle on the
    key only), so rerunning the same updates adds no duplicates.
    """
    current = current_version(spark, table_root)
    merged = updates
    if current is not None:
        kept = spark.read.parquet(current).join(updates.select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(updates, allowMissingColumns=True)
    version = f"{table_root.rstrip('/')}/v={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(version)
    spark.createDataFrame([(version,)], "path string").write.mode("append").parquet(
        f"{table_root.rstrip('/')}/_versions"
    )
    return version


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version of an upserted table, or None."""
    try:
        rows = (
            spark.read.parquet(f"{table_root.rstrip('/')}/_versions")
            .agg(F.max("path").alias("path"))
            .collect()
        )
    except AnalysisException:
        return None
    return rows[0]["path"] if rows and rows[0]["path"] else None


def read_upserted(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no version of {table_root} has been written")
    return spark.read.parquet(path)
