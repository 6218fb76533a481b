"""Pick, win and loss statistics over the match table.

Every statistic unpivots the match rows once into picks and aggregates once.
Aggregates are partial (map-side combined), so a champion that appears in a
third of all games costs one row per task before the shuffle, not a skewed
partition. Global totals are scalar subqueries, which Spark computes once and
inlines, instead of joins against one-row tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions.slots import FAIL_COLUMNS, ROLES, SLOT_COLUMNS, WIN_COLUMNS
from draftwise.operators.ordering import global_rank
from draftwise.operators.picks import to_picks


def all_picks(matches: DataFrame):
    """Scalar column: ten picks per match row, null slots included."""
    return matches.select((F.count(F.lit(1)) * 10).alias("all_picks")).scalar()


def outcome_counts(picks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Wins, losses and picks per key over non-null champion ids."""
    keys = keys or ["champion_id"]
    return (
        picks.filter(F.col("champion_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("won")).alias("count_win"),
            F.count_if(~F.col("won")).alias("count_fail"),
        )
        .withColumn("count_total", F.col("count_win") + F.col("count_fail"))
    )


def pick_rates(matches: DataFrame) -> DataFrame:
    """Share of all picks (null slots included in the denominator) per champion id."""
    counts = to_picks(matches).filter(F.col("champion_id").isNotNull()).groupBy("champion_id").agg(
        F.count(F.lit(1)).alias("count_total")
    )
    return counts.select(
        "champion_id", "count_total", (F.col("count_total") / all_picks(matches)).alias("rate_pick")
    )


def win_rates(matches: DataFrame) -> DataFrame:
    """Win rate of every champion id with at least one win."""
    c = outcome_counts(to_picks(matches)).filter(F.col("count_win") > 0)
    return c.select("champion_id", "count_win", "count_total", (F.col("count_win") / F.col("count_total")).alias("rate_win"))


def fail_rates(matches: DataFrame) -> DataFrame:
    """Loss rate of every champion id with at least one loss."""
    c = outcome_counts(to_picks(matches)).filter(F.col("count_fail") > 0)
    return c.select("champion_id", "count_fail", "count_total", (F.col("count_fail") / F.col("count_total")).alias("rate_fail"))


def match_totals(matches: DataFrame) -> DataFrame:
    """One row: matches, distinct games, distinct champions, picks and null picks.

    Games are counted on the match rows, before these become ten picks each;
    only the few champion ids are counted over the picks.
    """
    nulls = reduce(lambda a, b: a + b, (F.col(c).isNull().cast("int") for c in SLOT_COLUMNS))
    totals = matches.agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_distinct("game_id").alias("n_distinct_games"),
        F.coalesce(F.sum(nulls), F.lit(0)).alias("n_null_picks"),
    )
    n_champions = to_picks(matches).select(F.count_distinct("champion_id")).scalar()
    return totals.select(
        "n_matches", "n_distinct_games", n_champions.alias("n_champions"), (F.col("n_matches") * 10).alias("n_picks"), "n_null_picks"
    )


def champion_stats(matches: DataFrame, champions: DataFrame, both_outcomes: bool = True) -> DataFrame:
    """Named per-champion statistics with a win-rate rank.

    ``both_outcomes`` keeps only champions that both won and lost; otherwise a
    missing side counts 0. The pick-rate denominator counts every slot of every
    match row before any champion is dropped. Only ids in ``champions`` get a
    row. The rank window sees at most one row per catalog champion.
    """
    counts = outcome_counts(to_picks(matches))
    if both_outcomes:
        counts = counts.filter((F.col("count_win") > 0) & (F.col("count_fail") > 0))
    named = counts.join(champions.select("champion_id", "name"), "champion_id", "inner")
    rank_order = Window.orderBy(F.col("rate_win").desc(), F.col("champion_id").asc())
    return (
        named.select(
            F.col("champion_id").cast("int").alias("champion_id"),
            "name",
            "count_win",
            "count_fail",
            "count_total",
            (F.col("count_win") / F.col("count_total")).alias("rate_win"),
            (F.col("count_fail") / F.col("count_total")).alias("rate_fail"),
            (F.col("count_total") / all_picks(matches)).alias("rate_pick"),
        )
        .withColumn("rank", F.row_number().over(rank_order).cast("int"))
    )


def role_pools(matches: DataFrame) -> DataFrame:
    """Distinct ``(role, champion_id)`` over every non-null pick, either side."""
    return (
        to_picks(matches)
        .filter(F.col("champion_id").isNotNull())
        .select("role", "champion_id")
        .distinct()
    )


def role_pool(pools: DataFrame, role: str | None) -> DataFrame:
    """One role's champions; the role is matched ignoring case and outer spaces.

    An unknown or empty role gives no rows.
    """
    wanted = (role or "").strip().lower()
    if wanted not in ROLES:
        return pools.filter(F.lit(False)).select("champion_id")
    return pools.filter(F.col("role") == F.lit(wanted)).select("champion_id")


def champion_role_stats(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """Wins, losses and picks per catalog champion and role, with the role's share."""
    counts = outcome_counts(to_picks(matches), ["champion_id", "role"]).join(
        champions.select("champion_id"), "champion_id", "left_semi"
    )
    per_champion = Window.partitionBy("champion_id")
    return counts.select(
        "champion_id",
        "role",
        "count_win",
        "count_fail",
        "count_total",
        (F.col("count_win") / F.col("count_total")).alias("rate_win"),
        (F.col("count_total") / F.sum("count_total").over(per_champion)).alias("role_share"),
    )


def lane_matchups(matches: DataFrame) -> DataFrame:
    """Head-to-head record per role: every duel is counted from both champions' side."""
    duels = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.col(w).alias("winner"), F.col(f).alias("loser"))
            for role, w, f in zip(ROLES, WIN_COLUMNS, FAIL_COLUMNS)
        ]
    )
    d = matches.select(F.inline(duels)).filter(
        F.col("winner").isNotNull() & F.col("loser").isNotNull() & (F.col("winner") != F.col("loser"))
    )
    both_views = F.array(
        F.struct(F.col("winner").alias("champion_id"), F.col("loser").alias("opponent_id"), F.lit(1).alias("won")),
        F.struct(F.col("loser").alias("champion_id"), F.col("winner").alias("opponent_id"), F.lit(0).alias("won")),
    )
    return (
        d.select("role", F.inline(both_views))
        .groupBy("role", "champion_id", "opponent_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("won").cast("bigint").alias("wins"))
    )


def counter_picks(matchups: DataFrame, min_games: int = 20) -> DataFrame:
    """Per role and champion, the opponent with the best record against it.

    Ties go to more games, then the lowest opponent id. The choice is a
    partial-aggregable ``max`` over an ordering struct.
    """
    eligible = matchups.filter((F.col("games") >= min_games) & (F.col("opponent_id") != F.col("champion_id")))
    rate = (F.col("games") - F.col("wins")) / F.col("games")
    best = eligible.groupBy("role", "champion_id").agg(
        F.max(F.struct(rate.alias("rate"), F.col("games").alias("games"), (-F.col("opponent_id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "role",
        "champion_id",
        (-F.col("b.neg_id")).cast("int").alias("counter_id"),
        F.col("b.games").alias("games"),
        F.col("b.rate").alias("counter_win_rate"),
    )


def _side_pairs(cols: tuple[str, ...], won: bool):
    pairs = [
        F.struct(F.least(F.col(a), F.col(b)).alias("champion_a"), F.greatest(F.col(a), F.col(b)).alias("champion_b"))
        for i, a in enumerate(cols)
        for b in cols[i + 1 :]
    ]
    kept = F.array_distinct(
        F.filter(F.array(*pairs), lambda p: p["champion_a"].isNotNull() & p["champion_b"].isNotNull() & (p["champion_a"] != p["champion_b"]))
    )
    return F.transform(kept, lambda p: F.struct(p["champion_a"].alias("champion_a"), p["champion_b"].alias("champion_b"), F.lit(1 if won else 0).alias("won")))


def duo_synergy(matches: DataFrame) -> DataFrame:
    """Games and wins of every unordered pair of champions on one side."""
    pairs = F.concat(_side_pairs(WIN_COLUMNS, True), _side_pairs(FAIL_COLUMNS, False))
    return (
        matches.select(F.inline(pairs))
        .groupBy("champion_a", "champion_b")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("won").cast("bigint").alias("wins"))
        .withColumn("rate_win", F.col("wins") / F.col("games"))
    )


def duo_synergy_lift(matches: DataFrame) -> DataFrame:
    """Pairs with their win rate against the rate expected of the two champions alone.

    A champion's own rate is the share of sides holding it that won. Two
    independent influences ``a`` and ``b`` give ``ab / (ab + (1 - a)(1 - b))``.
    Pairs are ranked by lift, pairs without one last.
    """
    side = lambda columns, won: F.struct(F.array_distinct(F.array(*columns)).alias("side"), F.lit(won).alias("won"))
    sides = matches.select(F.inline(F.array(side(WIN_COLUMNS, 1), side(FAIL_COLUMNS, 0))))
    own = sides.select(F.explode("side").alias("champion_id"), "won").groupBy("champion_id").agg(F.avg("won").alias("rate"))
    pairs = duo_synergy(matches)
    for c in ("a", "b"):
        pairs = pairs.join(own.select(F.col("champion_id").alias(f"champion_{c}"), F.col("rate").alias(c)), f"champion_{c}")
    both = F.col("a") * F.col("b")
    neither = (1 - F.col("a")) * (1 - F.col("b"))
    # A champion that always won beside one that never did: the two cancel out.
    pairs = pairs.withColumn("expected_rate", F.when(both + neither > 0, both / (both + neither)).otherwise(0.5))
    pairs = pairs.withColumn("lift", F.when(F.col("expected_rate") > 0, F.col("rate_win") / F.col("expected_rate")))
    pairs = pairs.withColumn("_order", F.coalesce(-F.col("lift"), F.lit(float("inf"))))
    ranked = global_rank(pairs, ["_order", "champion_a", "champion_b"], "rank")
    columns = ("champion_a", "champion_b", "games", "wins", "rate_win", "expected_rate", "lift")
    return ranked.select(*columns, F.col("rank").cast("int").alias("rank"))


def champion_presence(matches: DataFrame) -> DataFrame:
    """Share of distinct games in which each champion appears in any slot."""
    n_games = matches.select(F.count_distinct("game_id")).scalar()
    present = (
        to_picks(matches)
        .filter(F.col("champion_id").isNotNull())
        .groupBy("champion_id")
        .agg(F.count_distinct("game_id").alias("games"))
    )
    return present.select("champion_id", "games", (F.col("games") / n_games).alias("presence"))
