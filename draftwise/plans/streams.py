"""Streaming jobs over a data folder: responses are read as a stream, processed
in micro-batches and kept under the shared root, so a rerun resumes where the
last one stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from draftwise.plans._sql import PICKS_CTE
from draftwise.plans.ingest import INGEST_MATCHES_SQL, MASTERY_CTE
from draftwise.session import derived_path
from draftwise.sources.tables import read_table
from draftwise.streaming import mastery, matches
from draftwise.streaming.sources import table_stream


def _root(spark: SparkSession, data_dir: str, kind: str) -> str:
    key = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return derived_path(spark, kind, key)


def match_stream_root(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir, "match_stream")
    matches.run_match_stream(table_stream(spark, data_dir, "match_payloads"), root)
    return root


def streaming_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated games upserted by game id from the stream of match responses."""
    return matches.match_table(spark, match_stream_root(spark, data_dir))


STREAMING_MATCH_INGEST_SQL = INGEST_MATCHES_SQL


def streaming_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion statistics kept up to date from the stream of match responses."""
    root = match_stream_root(spark, data_dir)
    return matches.champion_stats(spark, root, read_table(spark, data_dir, "champions"))


STREAMING_CHAMPION_STATS_SQL = f"""
WITH ingested AS ({INGEST_MATCHES_SQL}),
{PICKS_CTE.replace("FROM matches", "FROM ingested")}
SELECT CAST(p.champion_id AS INT) AS champion_id, c.name,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS count_win, CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS count_fail,
       CAST(count(*) AS BIGINT) AS count_total, count(*) FILTER (WHERE won) / count(*) AS rate_win
FROM picks p JOIN champions c ON c.champion_id = p.champion_id
GROUP BY p.champion_id, c.name
"""


def streaming_mastery_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest mastery per player and champion from the stream of mastery responses."""
    root = _root(spark, data_dir, "mastery_stream")
    mastery.run_mastery_stream(table_stream(spark, data_dir, "mastery_payloads"), root)
    return mastery.mastery_table(spark, root)


STREAMING_MASTERY_LATEST_SQL = f"""
WITH {MASTERY_CTE}
SELECT summoner_id, champion_id, points, level, fetched_at FROM mastery
"""
