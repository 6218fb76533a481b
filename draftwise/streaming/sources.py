"""Streaming sources: stored response tables read as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.sources.tables import is_folder, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream the Parquet files of one stored table of ``data_dir``.

    A table that is a folder is streamed part by part. For a table of one file,
    further files named like it that land beside it belong to it too. Each
    trigger reads at most ``files_per_trigger`` files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return landing_stream(spark, path, schema, files_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}*.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(data_dir)
    )


def landing_stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Stream every Parquet file that lands in ``landing_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
