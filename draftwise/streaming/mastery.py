"""Streaming mastery: the newest points per player and champion, upserted as
responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import ingest as ing
from draftwise.streaming.commits import commit, compact, merge_latest, read_commits

MASTERY_ROW_SCHEMA = "summoner_id string, champion_id int, points double, level int, fetched_at timestamp"
KEYS = ["summoner_id", "champion_id"]
ORDER = ["fetched_at", "points"]


COMPACT_EVERY = 100


def process_batch(batch: DataFrame, batch_id: int, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Commit the batch's newest counted response per (summoner, champion);
    every ``compact_every`` batches, merge the commits into a base."""
    latest = ing.latest_mastery(batch).select("summoner_id", "champion_id", "points", "level", "fetched_at")
    commit(latest, f"{root.rstrip('/')}/mastery", batch_id)
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        compact_mastery(batch.sparkSession, root)


def run_mastery_stream(stream: DataFrame, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Process every available mastery response of ``stream`` and stop; a rerun
    resumes after the last completed micro-batch."""
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root, compact_every))
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def mastery_table(spark: SparkSession, root: str) -> DataFrame:
    rows = read_commits(spark, f"{root.rstrip('/')}/mastery", MASTERY_ROW_SCHEMA)
    return merge_latest(rows, KEYS, ORDER).select("summoner_id", "champion_id", "points", "level", "fetched_at")


def compact_mastery(spark: SparkSession, root: str) -> str | None:
    """Merge the committed mastery batches into a base so later reads scan less."""
    return compact(spark, f"{root.rstrip('/')}/mastery", MASTERY_ROW_SCHEMA, KEYS, ORDER)
