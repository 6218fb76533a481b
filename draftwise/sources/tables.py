"""Access to the stored input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
return lazy DataFrames so that Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "champions",
    "matches",
    "match_payloads",
    "account_payloads",
    "matchlist_payloads",
    "mastery_payloads",
    "profile_pages",
    "participants",
    "participant_stats",
    "drafts",
    "draft_players",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _opened(spark: SparkSession, path: str):
    """A path and its file system, by the session's Hadoop settings."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    place, store = _opened(spark, path)
    return store.getFileStatus(place).isDirectory()


def table_state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the files of some tables: their names, sizes and times of change.

    Results kept for later runs carry it in their key, so that they are found
    again only while the tables stay as they are.
    """
    found = []
    for name in names:
        place, store = _opened(spark, table_path(data_dir, name))
        files = store.listFiles(place, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{name}/{file.getPath().getName()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()
