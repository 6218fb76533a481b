"""Large tables written in buckets of a key, so that joins on it need no shuffle."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def bucketed_table(path: str) -> str:
    """Name of the catalog table that knows the buckets of the files under ``path``."""
    return f"buckets_{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:16]}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Write ``df`` to a new folder in sorted buckets of ``key``. Tables with equally many buckets join in place.

    Rows are dealt by the same hash first, so that each bucket is one file.
    There are as many buckets as the session sets for shuffles, if not given.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
    dealt.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(bucketed_table(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, with their buckets if the session's catalog knows them."""
    name = bucketed_table(path)
    return spark.table(name) if spark.catalog.tableExists(name) else spark.read.parquet(path)
