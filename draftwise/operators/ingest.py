"""Ingest jobs over stored API responses.

Each stored response is parsed once, per row, with a narrow schema. Choosing
the newest response per key is an ``max_by``/``max`` aggregate on the key,
which Spark combines map-side, so a key fetched many times (or a very active
account) costs one row per task before the shuffle. Match responses are
shuffled as parsed fields and a hash of the body, never as raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.functions.payloads import (
    ACCOUNT_SCHEMA,
    MASTERY_LIST_SCHEMA,
    MASTERY_SCHEMA,
    MATCH_SCHEMA,
    MATCHLIST_SCHEMA,
    failed,
    is_json,
    is_json_array,
    is_json_object,
    parse,
)
from draftwise.functions.materialize import computed_once
from draftwise.functions.slots import ROLES

POSITIONS = tuple(r.upper() for r in ROLES)


def newest(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct (partial aggregate)."""
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- accounts


def parse_accounts(payloads: DataFrame) -> DataFrame:
    """Every account response with ``reason`` (null, failed or malformed) and parsed fields."""
    j = parse(F.col("body"), ACCOUNT_SCHEMA)
    reason = F.when(failed(F.col("status"), F.col("body")), F.lit("failed")).when(
        ~is_json_object(F.col("body")) | j["id"].isNull() | j["accountId"].isNull() | j["name"].isNull(),
        F.lit("malformed"),
    )
    return payloads.select(
        "*", reason.alias("reason"), j["id"].alias("summoner_id"), j["accountId"].alias("account_id"),
        j["name"].alias("name"),
    )


def ingest_accounts(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts (newest good response per summoner id) and the quarantine."""
    parsed = parse_accounts(payloads)
    good = parsed.filter(F.col("reason").isNull())
    accounts = newest(good, ["summoner_id"], [F.col("fetched_at"), F.col("body")], ["account_id", "name", "fetched_at"])
    quarantine = parsed.filter(F.col("reason").isNotNull()).select(*payloads.columns, "reason")
    return accounts.select("summoner_id", "account_id", "name", "fetched_at"), quarantine


# ---------------------------------------------------------------- match lists


def match_list_entries(payloads: DataFrame) -> DataFrame:
    """Every entry of every good match list: account, game, queue, timestamp and fetch time."""
    j = parse(F.col("body"), MATCHLIST_SCHEMA)
    good = payloads.filter(~failed(F.col("status"), F.col("body")) & is_json_object(F.col("body"))).select(
        "account_id", "fetched_at", j["matches"].alias("_m")
    )
    return good.filter(F.col("_m").isNotNull()).select(
        "account_id", "fetched_at", F.inline("_m")
    ).select("account_id", F.col("gameId").alias("game_id"), "queue", "timestamp", "fetched_at")


def ingest_match_ids(payloads: DataFrame) -> DataFrame:
    """One reference per (account, game): the entry from the newest list, then the
    smallest queue, then the smallest timestamp."""
    e = match_list_entries(payloads).filter(F.col("game_id").isNotNull())
    best = e.groupBy("account_id", "game_id").agg(
        F.min(
            F.struct(
                (-F.unix_micros("fetched_at")).alias("neg_fetch"), F.col("queue").alias("queue"),
                F.col("timestamp").alias("ts"),
            )
        ).alias("_b")
    )
    return best.select(
        "account_id", "game_id", F.col("_b.queue").alias("queue"),
        F.timestamp_millis(F.col("_b.ts")).alias("played_at"),
    )


def recent_ranked(refs: DataFrame, accounts: DataFrame, as_of: Column, queue: int = 420, days: int = 7) -> DataFrame:
    """References of known accounts in one queue with ``as_of - days <= played_at < as_of``."""
    start = as_of - F.make_interval(days=F.lit(days))
    return refs.filter(
        (F.col("queue") == queue) & (F.col("played_at") >= start) & (F.col("played_at") < as_of)
    ).join(accounts.select("account_id").distinct(), "account_id", "left_semi")


# ---------------------------------------------------------------- matches


def _position(lane: Column, role: Column) -> Column:
    base = (
        F.when(lane == "BOTTOM", F.lit("BOT"))
        .when(lane.isin("JUNGLE", "JUGGLE"), F.lit("JUG"))
        .when(lane == "MIDDLE", F.lit("MID"))
        .otherwise(lane)
    )
    return F.when((base == "BOT") & (F.coalesce(role, F.lit("")) == "DUO_SUPPORT"), F.lit("SUP")).otherwise(base)


def parse_matches(payloads: DataFrame) -> DataFrame:
    """Every match response with its validation ``outcome`` and parsed seats.

    ``outcome`` is valid, failed, malformed, none_lane or bad_roles, checked in
    that order. ``seats`` holds, per participant, its participant id, champion,
    side outcome (``Win``/``Fail`` of its team) and normalised position.
    """
    teams = F.col("_j.teams")
    seats = F.transform(
        F.col("_j.participants"),
        lambda p: F.struct(
            p["participantId"].alias("participant_id"),
            p["championId"].alias("champion_id"),
            F.try_element_at(F.filter(teams, lambda t: t["teamId"] == p["teamId"]), F.lit(1))["win"].alias("side"),
            _position(p["timeline"]["lane"], p["timeline"]["role"]).alias("position"),
        ),
    )
    expected = F.array(*[F.lit(f"{s}_{p}") for s in ("Win", "Fail") for p in POSITIONS])
    keys = F.transform(F.col("_seats"), lambda s: F.concat_ws("_", s["side"], s["position"]))
    key_ok = (
        F.forall(F.col("_seats"), lambda s: s["side"].isin("Win", "Fail") & s["position"].isin(*POSITIONS))
        & (F.size(F.array_distinct(keys)) == 10)
        & (F.size(F.array_intersect(keys, expected)) == 10)
    )
    shape_ok = (
        is_json_object(F.col("body")) & F.col("_j.teams").isNotNull()
        & (F.coalesce(F.size(F.col("_j.participants")), F.lit(-1)) == 10)
    )
    outcome = (
        F.when(failed(F.col("status"), F.col("body")), F.lit("failed"))
        .when(~shape_ok, F.lit("malformed"))
        .when(F.exists(F.col("_seats"), lambda s: F.coalesce(s["position"], F.lit("")).contains("NONE")), F.lit("none_lane"))
        .when(~key_ok, F.lit("bad_roles"))
        .otherwise(F.lit("valid"))
    )
    parsed = computed_once(payloads, parse(F.col("body"), MATCH_SCHEMA).alias("_j"))
    parsed = computed_once(parsed, seats.alias("_seats"))
    return parsed.withColumn("outcome", outcome).select(
        *payloads.columns,
        "outcome",
        F.col("_seats").alias("seats"),
        F.col("_j.gameCreation").alias("game_creation"),
        F.col("_j.gameVersion").alias("game_version"),
        F.col("_j.queueId").alias("queue_id"),
        F.col("_j.participantIdentities").alias("identities"),
        F.xxhash64("body").alias("body_hash"),
    )


def latest_valid(parsed: DataFrame) -> DataFrame:
    """Per game, the valid response with the latest fetch (ties: greatest hash of the body)."""
    valid = parsed.filter(F.col("outcome") == "valid")
    cols = ["fetched_at", "body_hash", "seats", "game_creation", "game_version", "queue_id", "identities"]
    return newest(valid, ["game_id"], [F.col("fetched_at"), F.col("body_hash")], cols)


def seat_champion(seats: Column, side: str, position: str) -> Column:
    return F.try_element_at(F.filter(seats, lambda s: (s["side"] == side) & (s["position"] == position)), F.lit(1))["champion_id"]


def pivot_matches(kept: DataFrame, *more: str) -> DataFrame:
    """Eleven-column match rows (plus ``fetched_at`` and ``more`` columns) from validated seats."""
    slots = [
        seat_champion(F.col("seats"), side, pos).alias(f"{prefix}_{pos.lower()}")
        for side, prefix in (("Win", "win"), ("Fail", "fail"))
        for pos in POSITIONS
    ]
    return kept.select("game_id", *slots, "fetched_at", *more)


def ingest_matches(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid games as match rows, and the quarantine of rejected responses."""
    parsed = parse_matches(payloads)
    matches = pivot_matches(latest_valid(parsed))
    quarantine = parsed.filter(F.col("outcome") != "valid").select(*payloads.columns, F.col("outcome").alias("reason"))
    return matches, quarantine


def patch(version: Column) -> Column:
    """The first two parts of a game version such as ``9.4.263.1``; null without a version."""
    return F.substring_index(version, ".", 2)


def seat_picks(kept: DataFrame) -> DataFrame:
    """Ten pick rows per kept game: game, participant, champion, win flag and position."""
    return kept.select("game_id", "game_creation", "game_version", F.inline("seats")).select(
        "game_id", "game_creation", "game_version", "participant_id", "champion_id",
        (F.col("side") == "Win").alias("won"), "position",
    )


def player_picks(kept: DataFrame) -> DataFrame:
    """Each identified player of a kept game with the champion of their participant id."""
    ids = kept.filter(F.col("identities").isNotNull()).select("game_id", "seats", F.explode("identities").alias("_i"))
    seat = F.filter(F.col("seats"), lambda s: s["participant_id"] == F.col("_i.participantId"))
    linked = ids.select(
        "game_id",
        F.col("_i.player.summonerId").alias("summoner_id"),
        F.try_element_at(seat, F.lit(1)).alias("_s"),
    )
    return linked.filter(F.col("summoner_id").isNotNull() & F.col("_s").isNotNull()).select(
        "game_id", "summoner_id", F.col("_s.champion_id").alias("champion_id"), (F.col("_s.side") == "Win").alias("won")
    )


# ---------------------------------------------------------------- mastery


def mastery_responses(payloads: DataFrame) -> DataFrame:
    """Counted single-champion mastery responses: summoner, champion, points, level, fetch time."""
    j = parse(F.col("body"), MASTERY_SCHEMA)
    return payloads.filter(
        F.col("champion_id").isNotNull() & ~failed(F.col("status"), F.col("body")) & is_json_object(F.col("body"))
    ).select(
        "summoner_id", "champion_id", "fetched_at",
        j["championPoints"].alias("points"), j["championLevel"].alias("level"),
    ).filter(F.col("points").isNotNull())


def latest_mastery(payloads: DataFrame) -> DataFrame:
    """Newest counted response per (summoner, champion), ties to the greatest points."""
    m = mastery_responses(payloads)
    return newest(m, ["summoner_id", "champion_id"], [F.col("fetched_at"), F.col("points")], ["points", "level", "fetched_at"])


def player_points(payloads: DataFrame) -> DataFrame:
    """Points of each player on each champion: the greater of the newest single and whole-list response."""
    both = latest_mastery(payloads).select("summoner_id", "champion_id", "points").unionByName(parse_mastery_lists(payloads))
    return both.groupBy("summoner_id", "champion_id").agg(F.max("points").alias("points"))


def attach_mastery(picks: DataFrame, payloads: DataFrame) -> DataFrame:
    """Picks with the player's points on the champion played; picks without a response drop."""
    latest = latest_mastery(payloads).select("summoner_id", "champion_id", "points")
    return picks.join(latest, ["summoner_id", "champion_id"], "inner")


def parse_mastery_lists(payloads: DataFrame) -> DataFrame:
    """Champions and points of each summoner's newest whole-list response, ties to the greatest body.

    Lists are shuffled as champions and points with a hash of the body. Bodies
    are compared only where different ones were fetched at the same latest time.
    """
    lists = payloads.filter(
        F.col("champion_id").isNull() & ~failed(F.col("status"), F.col("body")) & is_json_array(F.col("body"))
    ).select("summoner_id", "fetched_at", "body")
    points = F.transform(parse(F.col("body"), MASTERY_LIST_SCHEMA), lambda m: F.struct(m["championId"].alias("championId"), m["championPoints"].alias("championPoints")))
    rows = lists.select("summoner_id", "fetched_at", points.alias("points"), F.xxhash64("body").alias("hash"))
    latest = rows.groupBy("summoner_id").agg(
        F.max_by("points", F.struct("fetched_at", "hash")).alias("points"),
        F.max(F.struct("fetched_at", "hash")).alias("last"),
        F.max(F.struct("fetched_at", F.bitwise_not("hash").alias("hash"))).alias("first"),
    )
    tied = F.col("last.hash") != F.bitwise_not(F.col("first.hash"))
    ties = latest.where(tied).select("summoner_id", F.col("last.fetched_at").alias("fetched_at"))
    settled = lists.join(ties, ["summoner_id", "fetched_at"], "left_semi").groupBy("summoner_id").agg(F.max("body").alias("body"))
    found = latest.where(~tied).select("summoner_id", "points").unionByName(settled.select("summoner_id", points.alias("points")))
    return (
        found.select("summoner_id", F.inline("points"))
        .filter(F.col("championId").isNotNull())
        .groupBy("summoner_id", F.col("championId").alias("champion_id"))
        .agg(F.max("championPoints").alias("points"))
    )


# ---------------------------------------------------------------- open requests


def unanswered(known: DataFrame, responses: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct known keys that no stored response settles, with the number of ``tries``.

    A response settles its key when it holds complete JSON, or says that there
    is nothing to get; only rate-limited and damaged ones are asked for again.
    Equal responses count as one try.
    """
    settles = ((F.col("status") == 200) & is_json(F.col("body"))) | ~F.col("status").isin(200, 429)
    others = [c for c in responses.columns if c not in (*keys, "body")]
    answers = responses.groupBy(*keys).agg(
        F.max(F.coalesce(settles, F.lit(False))).alias("_settled"),
        F.count_distinct(F.struct(*others, F.sha2("body", 256).alias("_body"))).alias("tries"),
    )
    open_keys = known.select(*keys).dropna().distinct().join(answers, keys, "left")
    return open_keys.where(~F.coalesce("_settled", F.lit(False))).select(*keys, F.coalesce("tries", F.lit(0)).alias("tries"))
