"""Files that tasks write to and read from the session's shared folder.

A task may run more than once. Each attempt writes a file of its own name, and
only the rows that Spark keeps of finished tasks tell which files count.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from draftwise.session import ensure_checkpoint_dir, shared_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_root(spark)}/draftwise/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it again, so that nothing after it computes it anew."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """End the lineage of a small or repeatedly used table with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create(folder: str, suffix: str):
    """Open a new file in a folder; returns its path and the stream."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)


def open_file(path: str):
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
