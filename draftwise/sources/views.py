"""SQL access: the match archive, its picks and champion statistics as temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators.picks import to_picks
from draftwise.operators.stats import champion_stats, pick_rates
from draftwise.sources.tables import read_table


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register ``matches``, ``champions``, ``picks``, ``pick_counts`` and ``champion_stats`` temp views.

    Views are lazy plans: ``spark.sql`` queries over them are optimised together
    with the view definitions (pruning and pushdown reach the Parquet scans).
    """
    matches = read_table(spark, data_dir, "matches")
    champions = read_table(spark, data_dir, "champions")
    views: dict[str, DataFrame] = {
        "matches": matches,
        "champions": champions,
        "picks": to_picks(matches),
        "pick_counts": pick_rates(matches).select("champion_id", "count_total"),
        "champion_stats": champion_stats(matches, champions).drop("rank"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def drafts_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A drafts table from in-memory ``(request_id, lineup)`` records."""
    return spark.createDataFrame(rows, "request_id bigint, lineup array<int>")
