"""Team rosters and win rates from participant and outcome fact tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.operators.ordering import global_rank


def union_shards(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def participant_outcomes(participants: DataFrame, stats: DataFrame) -> DataFrame:
    """Participants joined to every stats row of the same id (inner)."""
    return participants.select("id", "matchid", "championid").join(stats.select("id", "win"), "id", "inner")


def team_rosters(participants: DataFrame, stats: DataFrame) -> DataFrame:
    """Champion ids per ``(matchid, win)``, ordered by participant id, with a global rank.

    A roster holds one game's participants, so each group is bounded by the
    team size; the size is reported, not checked.
    """
    joined = participant_outcomes(participants, stats).filter(
        F.col("win").isNotNull() & F.col("championid").isNotNull()
    )
    rosters = joined.groupBy("matchid", "win").agg(
        F.array_sort(F.collect_list(F.struct("id", "championid"))).alias("_members")
    )
    rosters = rosters.select(
        "matchid",
        "win",
        F.transform("_members", lambda m: m["championid"]).alias("champions"),
        F.size("_members").alias("size"),
    )
    return global_rank(rosters, ["matchid", "win"], "rank")


def participant_result(stats: DataFrame) -> DataFrame:
    """One outcome per participant id: its non-null wins must agree across shards."""
    return (
        stats.filter(F.col("win").isNotNull())
        .groupBy("id")
        .agg(F.min("win").alias("_lo"), F.max("win").alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select("id", F.col("_lo").alias("win"))
    )


def counted_participants(participants: DataFrame, stats: DataFrame) -> DataFrame:
    """``matchid, champion_id, win`` of every participant with a champion and one outcome."""
    played = participants.filter(
        F.col("championid").isNotNull() & (F.col("championid") == F.floor("championid"))
    ).select("id", "matchid", F.col("championid").cast("int").alias("champion_id"))
    return played.join(participant_result(stats), "id", "inner").drop("id")


def champion_cores(participants: DataFrame, stats: DataFrame, min_games: int = 10) -> DataFrame:
    """Sets of three to five champions that stood together on at least ``min_games`` sides.

    Only sides of exactly five participants with different champions count.
    Each gives its sixteen sets at once, so all sizes are counted in one
    aggregation, and frequent sets are combined before the shuffle.
    """
    sides = counted_participants(participants, stats).groupBy("matchid", "win").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_set("champion_id")).alias("side")
    )
    sides = sides.where((F.col("size") == 5) & (F.size("side") == 5))
    sets = [F.array(*[F.col("side")[i] for i in some]) for size in (3, 4, 5) for some in combinations(range(5), size)]
    return (
        sides.select("win", F.explode(F.array(*sets)).alias("champions"))
        .groupBy("champions")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win") == 1).alias("wins"))
        .where(F.col("games") >= min_games)
        .select("champions", F.size("champions").alias("size"), "games", "wins", (F.col("wins") / F.col("games")).alias("rate_win"))
    )


def roster_win_rates(participants: DataFrame, stats: DataFrame) -> DataFrame:
    """Per champion games and wins, each participant counted once."""
    return (
        counted_participants(participants, stats)
        .groupBy("champion_id")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win") == 1).alias("wins"))
        .withColumn("rate_win", F.col("wins") / F.col("games"))
    )
