"""Streaming match ingest: validated games upserted by game id, a quarantine,
and champion statistics kept up to date, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.slots import SLOT_COLUMNS
from draftwise.operators import ingest as ing
from draftwise.operators.picks import to_picks
from draftwise.streaming.commits import commit, compact, merge_latest, read_commits

MATCH_ROW_SCHEMA = (
    "game_id bigint, " + ", ".join(f"{c} int" for c in SLOT_COLUMNS) + ", fetched_at timestamp, body_hash bigint"
)
DELTA_SCHEMA = "champion_id int, d_win bigint, d_fail bigint"


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {
        "matches": f"{root}/matches",
        "quarantine": f"{root}/quarantine",
        "deltas": f"{root}/champion_deltas",
        "checkpoint": f"{root}/_checkpoint",
    }


def _stat_rows(rows: DataFrame, sign: int) -> DataFrame:
    picks = to_picks(rows.select("game_id", *SLOT_COLUMNS)).filter(F.col("champion_id").isNotNull())
    return picks.select(
        "champion_id",
        (F.when(F.col("won"), sign).otherwise(0)).cast("bigint").alias("d_win"),
        (F.when(~F.col("won"), sign).otherwise(0)).cast("bigint").alias("d_fail"),
    )


COMPACT_EVERY = 100


def process_batch(batch: DataFrame, batch_id: int, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Validate one micro-batch of match responses and commit its effects.

    The batch is compared with the table as of the earlier batches only, so a
    replay of the same batch id computes the same effects. Every
    ``compact_every`` batches the match commits are merged into a base.
    """
    spark = batch.sparkSession
    p = _paths(root)
    parsed = ing.parse_matches(batch).cache()
    kept = ing.latest_valid(parsed)
    rows = ing.pivot_matches(kept, "body_hash")
    before = merge_latest(read_commits(spark, p["matches"], MATCH_ROW_SCHEMA, before=batch_id), ["game_id"], ["fetched_at", "body_hash"])
    old = before.join(rows.select("game_id"), "game_id", "left_semi")
    newer = rows.alias("n").join(old.alias("o"), "game_id", "left").filter(
        F.col("o.fetched_at").isNull()
        | (F.struct(F.col("n.fetched_at"), F.col("n.body_hash")) > F.struct(F.col("o.fetched_at"), F.col("o.body_hash")))
    ).select("game_id", *[F.col(f"n.{c}").alias(c) for c in [*SLOT_COLUMNS, "fetched_at", "body_hash"]])
    replaced = old.join(newer.select("game_id"), "game_id", "left_semi")
    deltas = (
        _stat_rows(newer, 1)
        .unionByName(_stat_rows(replaced, -1))
        .groupBy("champion_id")
        .agg(F.sum("d_win").alias("d_win"), F.sum("d_fail").alias("d_fail"))
    )
    commit(newer, p["matches"], batch_id)
    commit(deltas, p["deltas"], batch_id)
    commit(parsed.filter(F.col("outcome") != "valid").select(*batch.columns, F.col("outcome").alias("reason")), p["quarantine"], batch_id)
    parsed.unpersist()
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        compact_matches(spark, root)


def run_match_stream(stream: DataFrame, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Process every available response of ``stream`` and stop.

    Progress is kept in ``root/_checkpoint``; a rerun resumes after the last
    completed micro-batch.
    """
    p = _paths(root)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root, compact_every))
        .option("checkpointLocation", p["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def compact_matches(spark: SparkSession, root: str) -> str | None:
    """Merge the committed match batches into a base so later batches read less.

    Only the match rows are compacted: champion deltas are summed, and a sum
    over all batches is already what readers need.
    """
    return compact(spark, _paths(root)["matches"], MATCH_ROW_SCHEMA, ["game_id"], ["fetched_at", "body_hash"])


def match_table(spark: SparkSession, root: str) -> DataFrame:
    """The upserted match table: one row per game, its newest valid response."""
    rows = read_commits(spark, _paths(root)["matches"], MATCH_ROW_SCHEMA)
    return merge_latest(rows, ["game_id"], ["fetched_at", "body_hash"]).select("game_id", *SLOT_COLUMNS, "fetched_at")


def quarantine_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_commits(spark, _paths(root)["quarantine"], schema)


def champion_stats(spark: SparkSession, root: str, champions: DataFrame) -> DataFrame:
    """Champion wins, losses and picks over the counted games, summed from the
    per-batch deltas; catalog champions with at least one pick."""
    d = read_commits(spark, _paths(root)["deltas"], DELTA_SCHEMA)
    totals = d.groupBy("champion_id").agg(F.sum("d_win").alias("count_win"), F.sum("d_fail").alias("count_fail"))
    return (
        totals.withColumn("count_total", F.col("count_win") + F.col("count_fail"))
        .filter(F.col("count_total") > 0)
        .join(champions.select(F.col("champion_id").cast("int").alias("champion_id"), "name"), "champion_id")
        .select("champion_id", "name", "count_win", "count_fail", "count_total",
                (F.col("count_win") / F.col("count_total")).alias("rate_win"))
    )
