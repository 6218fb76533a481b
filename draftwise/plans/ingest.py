"""Ingest jobs: stored account, match-list, match and mastery responses become
validated tables, dated snapshots and upserts, plus reports over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.time import utc_day, utc_day_of_millis
from draftwise.operators import ingest as ing
from draftwise.sources.snapshots import current_version, read_upserted, upsert_by_key, write_snapshot
from draftwise.sources.tables import read_table


def _payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- accounts


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account row per summoner id from the newest good response."""
    return ing.ingest_accounts(_payloads(spark, data_dir, "account_payloads"))[0]


def run_ingest_accounts(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | str) -> DataFrame:
    """Write the accounts snapshot for ``run_date`` (a rerun replaces that date)
    and the quarantine of failed and malformed responses."""
    accounts, quarantine = ing.ingest_accounts(_payloads(spark, data_dir, "account_payloads"))
    write_snapshot(accounts, out_root, "account", run_date)
    write_snapshot(quarantine, out_root, "account_quarantine", run_date)
    return accounts


ACCOUNTS_CTE = """accounts_parsed AS (
  SELECT request_name, fetched_at, status, body,
         json_extract_string(body, '$.id') AS summoner_id,
         json_extract_string(body, '$.accountId') AS account_id,
         json_extract_string(body, '$.name') AS name
  FROM account_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), accounts_good AS (
  SELECT * FROM accounts_parsed WHERE summoner_id IS NOT NULL AND account_id IS NOT NULL AND name IS NOT NULL
), accounts AS (
  SELECT summoner_id, account_id, name, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY summoner_id ORDER BY fetched_at DESC, body DESC) AS rn FROM accounts_good
  ) WHERE rn = 1
)"""

INGEST_ACCOUNTS_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT summoner_id, account_id, name, fetched_at FROM accounts
"""


# ---------------------------------------------------------------- match lists


def ingest_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One match reference per account and game from the stored match lists."""
    return ing.ingest_match_ids(_payloads(spark, data_dir, "matchlist_payloads"))


def run_ingest_match_ids(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | str) -> DataFrame:
    """Write the reference snapshot for ``run_date`` and the distinct game ids to fetch."""
    refs = ingest_match_ids(spark, data_dir)
    write_snapshot(refs, out_root, "matchId", run_date)
    write_snapshot(refs.select("game_id").distinct(), out_root, "games_to_fetch", run_date)
    return refs


REFS_CTE = """entries AS (
  SELECT account_id, fetched_at, unnest(json_transform(body, '{"matches":[{"gameId":"BIGINT","queue":"INTEGER","timestamp":"BIGINT"}]}').matches) AS e
  FROM matchlist_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.matches') = 'ARRAY'
), refs AS (
  SELECT account_id, game_id, queue, make_timestamp(ts * 1000) AS played_at FROM (
    SELECT account_id, e.gameId AS game_id, e.queue AS queue, e.timestamp AS ts,
           row_number() OVER (PARTITION BY account_id, e.gameId ORDER BY fetched_at DESC, e.queue ASC NULLS LAST, e.timestamp ASC NULLS LAST) AS rn
    FROM entries WHERE e.gameId IS NOT NULL
  ) WHERE rn = 1
)"""

INGEST_MATCH_IDS_SQL = f"""
WITH {REFS_CTE}
SELECT account_id, game_id, queue, played_at FROM refs
"""


def queue_mix_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed games per account and queue with the first and last play time."""
    return ingest_match_ids(spark, data_dir).groupBy("account_id", "queue").agg(
        F.count_distinct("game_id").alias("games"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )


QUEUE_MIX_PER_ACCOUNT_SQL = f"""
WITH {REFS_CTE}
SELECT account_id, queue, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM refs GROUP BY account_id, queue
"""


def recent_ranked(spark: SparkSession, data_dir: str, as_of=None, queue: int = 420, days: int = 7) -> DataFrame:
    """Ranked games of known accounts played in the ``days`` before ``as_of``.

    Without ``as_of`` the cutoff is the newest stored match-list fetch, the
    moment the lists describe.
    """
    lists = _payloads(spark, data_dir, "matchlist_payloads")
    cutoff = F.lit(as_of).cast("timestamp") if as_of is not None else lists.select(F.max("fetched_at")).scalar()
    refs = ing.ingest_match_ids(lists)
    accounts = ingest_accounts(spark, data_dir)
    return ing.recent_ranked(refs, accounts, cutoff, queue, days)


RECENT_RANKED_SQL = f"""
WITH {REFS_CTE}, {ACCOUNTS_CTE}
SELECT account_id, game_id, queue, played_at FROM refs
WHERE queue = 420
  AND played_at >= (SELECT max(fetched_at) FROM matchlist_payloads) - INTERVAL 7 DAY
  AND played_at < (SELECT max(fetched_at) FROM matchlist_payloads)
  AND account_id IN (SELECT account_id FROM accounts)
"""


# ---------------------------------------------------------------- matches


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated match row per game from its newest valid response."""
    return ing.ingest_matches(_payloads(spark, data_dir, "match_payloads"))[0]


def run_ingest_matches(spark: SparkSession, data_dir: str, table_root: str, quarantine_path: str) -> DataFrame:
    """Upsert validated games into the match table at ``table_root`` by game id
    and write the rejected responses, with their reason, to ``quarantine_path``
    (a new folder for each run).

    The first run starts the table from the stored match archive. Rerunning
    with the same responses replaces the same games and adds no duplicates.
    """
    matches, quarantine = ing.ingest_matches(_payloads(spark, data_dir, "match_payloads"))
    if current_version(spark, table_root) is None:
        upsert_by_key(spark, table_root, read_table(spark, data_dir, "matches"), ["game_id"])
    upsert_by_key(spark, table_root, matches, ["game_id"])
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return read_upserted(spark, table_root)


MATCH_OUTCOMES_CTE = """mp AS (
  SELECT row_number() OVER () AS rid, game_id, fetched_at, status, body,
    CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN
      json_transform(body, '{"gameCreation":"BIGINT","gameVersion":"VARCHAR","teams":[{"teamId":"INTEGER","win":"VARCHAR"}],"participants":[{"participantId":"INTEGER","teamId":"INTEGER","championId":"INTEGER","timeline":{"lane":"VARCHAR","role":"VARCHAR"}}],"participantIdentities":[{"participantId":"INTEGER","player":{"summonerId":"VARCHAR"}}]}')
    END AS j
  FROM match_payloads
), seats AS (
  SELECT rid, p.participantId AS participant_id, p.championId AS champion_id,
         list_filter(j.teams, lambda t: t.teamId = p.teamId)[1].win AS side,
         CASE WHEN base = 'BOT' AND coalesce(p.timeline.role, '') = 'DUO_SUPPORT' THEN 'SUP' ELSE base END AS position
  FROM (
    SELECT rid, j, p,
           CASE WHEN p.timeline.lane = 'BOTTOM' THEN 'BOT' WHEN p.timeline.lane IN ('JUNGLE', 'JUGGLE') THEN 'JUG'
                WHEN p.timeline.lane = 'MIDDLE' THEN 'MID' ELSE p.timeline.lane END AS base
    FROM (SELECT rid, j, unnest(j.participants) AS p FROM mp WHERE j IS NOT NULL)
  )
), seat_checks AS (
  SELECT rid,
         bool_or(coalesce(position, '') LIKE '%NONE%') AS none_lane,
         bool_and(side IN ('Win', 'Fail') AND position IN ('TOP', 'JUG', 'MID', 'BOT', 'SUP')) AND count(DISTINCT side || '_' || position) = 10 AS keys_ok
  FROM seats GROUP BY rid
), outcomes AS (
  SELECT mp.*,
    CASE WHEN status <> 200 OR body IS NULL THEN 'failed'
         WHEN j IS NULL OR j.teams IS NULL OR coalesce(len(j.participants), -1) <> 10 THEN 'malformed'
         WHEN c.none_lane THEN 'none_lane'
         WHEN NOT coalesce(c.keys_ok, false) THEN 'bad_roles'
         ELSE 'valid' END AS outcome
  FROM mp LEFT JOIN seat_checks c USING (rid)
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, body DESC) AS rn FROM outcomes WHERE outcome = 'valid'
  ) WHERE rn = 1
), kept_seats AS (
  SELECT k.game_id, k.fetched_at, k.j, s.participant_id, s.champion_id, s.side, s.position
  FROM kept k JOIN seats s USING (rid)
)"""

INGEST_MATCHES_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}
SELECT game_id,
  max(champion_id) FILTER (WHERE side = 'Win' AND position = 'TOP') AS win_top,
  max(champion_id) FILTER (WHERE side = 'Win' AND position = 'JUG') AS win_jug,
  max(champion_id) FILTER (WHERE side = 'Win' AND position = 'MID') AS win_mid,
  max(champion_id) FILTER (WHERE side = 'Win' AND position = 'BOT') AS win_bot,
  max(champion_id) FILTER (WHERE side = 'Win' AND position = 'SUP') AS win_sup,
  max(champion_id) FILTER (WHERE side = 'Fail' AND position = 'TOP') AS fail_top,
  max(champion_id) FILTER (WHERE side = 'Fail' AND position = 'JUG') AS fail_jug,
  max(champion_id) FILTER (WHERE side = 'Fail' AND position = 'MID') AS fail_mid,
  max(champion_id) FILTER (WHERE side = 'Fail' AND position = 'BOT') AS fail_bot,
  max(champion_id) FILTER (WHERE side = 'Fail' AND position = 'SUP') AS fail_sup,
  max(fetched_at) AS fetched_at
FROM kept_seats GROUP BY game_id
"""


def _kept_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.latest_valid(ing.parse_matches(_payloads(spark, data_dir, "match_payloads")))


def ingest_player_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified player of every valid game with the champion they played."""
    return ing.player_picks(_kept_games(spark, data_dir)).select("game_id", "summoner_id", "champion_id")


def run_ingest_player_picks(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    picks = ingest_player_picks(spark, data_dir)
    picks.write.mode("errorifexists").parquet(out_path)
    return picks


PLAYER_PICKS_CTE = """player_picks AS (
  SELECT k.game_id, k.i.player.summonerId AS summoner_id, s.champion_id, s.side = 'Win' AS won
  FROM (SELECT game_id, rid, unnest(j.participantIdentities) AS i FROM kept WHERE j.participantIdentities IS NOT NULL) k
  JOIN seats s ON s.rid = k.rid AND s.participant_id = k.i.participantId
  WHERE k.i.player.summonerId IS NOT NULL
)"""

INGEST_PLAYER_PICKS_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE}
SELECT game_id, summoner_id, champion_id FROM player_picks
"""


def quality_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.parse_matches(_payloads(spark, data_dir, "match_payloads"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of stored match responses by validation outcome."""
    return quality_outcomes(spark, data_dir).groupBy(
        utc_day(F.col("fetched_at")).alias("day"), "outcome"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("distinct_games"))


INGEST_QUALITY_REPORT_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}
SELECT CAST(fetched_at AS DATE) AS day, outcome, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT game_id) AS BIGINT) AS distinct_games
FROM outcomes GROUP BY 1, 2
"""


def daily_pick_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily picks and wins of each champion over the valid games."""
    picks = ing.seat_picks(_kept_games(spark, data_dir)).withColumn(
        "day", utc_day_of_millis(F.col("game_creation"))
    )
    counts = picks.groupBy("day", "champion_id").agg(
        F.count(F.lit(1)).alias("picks"), F.count_if("won").alias("wins")
    )
    games_per_day = picks.groupBy("day").agg((F.count_distinct("game_id") * 10).alias("_slots"))
    return counts.join(games_per_day, "day").select(
        "day", "champion_id", "picks", "wins", (F.col("picks") / F.col("_slots")).alias("pick_share")
    )


DAILY_PICK_TREND_SQL = f"""
WITH {MATCH_OUTCOMES_CTE},
p AS (SELECT game_id, CAST(make_timestamp(j.gameCreation * 1000) AS DATE) AS day, champion_id, side = 'Win' AS won FROM kept_seats),
d AS (SELECT day, count(DISTINCT game_id) * 10 AS slots FROM p GROUP BY day)
SELECT p.day, p.champion_id, CAST(count(*) AS BIGINT) AS picks, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
       count(*) / any_value(d.slots) AS pick_share
FROM p JOIN d ON p.day = d.day OR (p.day IS NULL AND d.day IS NULL) GROUP BY p.day, p.champion_id
"""


def patch_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion win rates per game version (major.minor)."""
    picks = ing.seat_picks(_kept_games(spark, data_dir))
    return (
        picks.groupBy(ing.patch(F.col("game_version")).alias("patch"), "champion_id")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("rate_win", F.col("wins") / F.col("games"))
    )


PATCH_WIN_RATES_SQL = f"""
WITH {MATCH_OUTCOMES_CTE},
p AS (SELECT CASE WHEN j.gameVersion IS NULL THEN NULL
                  WHEN len(string_split(j.gameVersion, '.')) >= 2 THEN string_split(j.gameVersion, '.')[1] || '.' || string_split(j.gameVersion, '.')[2]
                  ELSE j.gameVersion END AS patch,
             champion_id, side = 'Win' AS won FROM kept_seats)
SELECT patch, champion_id, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS rate_win
FROM p GROUP BY patch, champion_id
"""


def late_payloads(spark: SparkSession, data_dir: str, max_lag_hours: float = 7 * 24) -> DataFrame:
    """Valid games first fetched more than ``max_lag_hours`` after they were created."""
    parsed = ing.parse_matches(_payloads(spark, data_dir, "match_payloads"))
    first = parsed.filter(F.col("outcome") == "valid").groupBy("game_id").agg(F.min("fetched_at").alias("first_fetched_at"))
    kept = ing.latest_valid(parsed).select("game_id", F.timestamp_millis("game_creation").alias("created_at"))
    lag = (F.unix_micros("first_fetched_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (
        kept.join(first, "game_id")
        .select("game_id", "created_at", "first_fetched_at", lag.alias("lag_hours"))
        .filter(F.col("lag_hours") > F.lit(float(max_lag_hours)))
    )


LATE_PAYLOADS_SQL = f"""
WITH {MATCH_OUTCOMES_CTE},
f AS (SELECT game_id, min(fetched_at) AS first_fetched_at FROM outcomes WHERE outcome = 'valid' GROUP BY game_id),
k AS (SELECT game_id, make_timestamp(j.gameCreation * 1000) AS created_at FROM kept)
SELECT k.game_id, k.created_at, f.first_fetched_at,
       (epoch_us(f.first_fetched_at) - epoch_us(k.created_at)) / 3600000000.0 AS lag_hours
FROM k JOIN f USING (game_id)
WHERE (epoch_us(f.first_fetched_at) - epoch_us(k.created_at)) / 3600000000.0 > 168.0
"""


def account_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: listed games, how many were fetched and how many are valid."""
    refs = ingest_match_ids(spark, data_dir).select("account_id", "game_id").distinct()
    fetched = _payloads(spark, data_dir, "match_payloads").select("game_id").distinct().withColumn("_f", F.lit(1))
    valid = ingest_matches(spark, data_dir).select("game_id").withColumn("_v", F.lit(1))
    joined = refs.join(fetched, "game_id", "left").join(valid, "game_id", "left")
    return joined.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("_f").alias("fetched"),
        F.count("_v").alias("valid"),
    ).withColumn("valid_share", F.col("valid") / F.col("listed"))


ACCOUNT_MATCH_COVERAGE_SQL = f"""
WITH {REFS_CTE}, {MATCH_OUTCOMES_CTE},
r AS (SELECT DISTINCT account_id, game_id FROM refs)
SELECT account_id, CAST(count(*) AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE game_id IN (SELECT game_id FROM match_payloads)) AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE game_id IN (SELECT game_id FROM kept)) AS BIGINT) AS valid,
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM kept)) / count(*) AS valid_share
FROM r GROUP BY account_id
"""


def player_champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's games, wins, distinct champions and most played champion."""
    picks = ing.player_picks(_kept_games(spark, data_dir))
    per_champion = picks.groupBy("summoner_id", "champion_id").agg(
        F.count(F.lit(1)).alias("g"), F.count_if("won").alias("w")
    )
    return per_champion.groupBy("summoner_id").agg(
        F.sum("g").alias("games"),
        F.sum("w").alias("wins"),
        F.count("champion_id").alias("n_champions"),
        F.max(F.struct(F.col("g"), (-F.col("champion_id")).alias("neg"))).alias("_top"),
    ).select("summoner_id", "games", "wins", "n_champions", (-F.col("_top.neg")).cast("int").alias("top_champion_id"))


PLAYER_CHAMPION_POOL_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE},
pc AS (SELECT summoner_id, champion_id, count(*) AS g, count(*) FILTER (WHERE won) AS w FROM player_picks GROUP BY 1, 2)
SELECT summoner_id, CAST(sum(g) AS BIGINT) AS games, CAST(sum(w) AS BIGINT) AS wins,
       CAST(count(champion_id) AS BIGINT) AS n_champions,
       CAST(arg_max(champion_id, g * 100000 - champion_id) AS INT) AS top_champion_id
FROM pc GROUP BY summoner_id
"""


# ---------------------------------------------------------------- mastery


def ingest_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player picks with the player's mastery points on the champion played."""
    picks = ingest_player_picks(spark, data_dir)
    return ing.attach_mastery(picks, _payloads(spark, data_dir, "mastery_payloads")).select(
        "game_id", "summoner_id", "champion_id", "points"
    )


def run_ingest_mastery(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | str) -> DataFrame:
    """Write the pick mastery snapshot for ``run_date``."""
    rows = ingest_mastery(spark, data_dir)
    write_snapshot(rows, out_root, "champion", run_date)
    return rows


MASTERY_CTE = """mastery AS (
  SELECT summoner_id, champion_id, points, level, fetched_at FROM (
    SELECT summoner_id, champion_id, fetched_at,
           json_extract(body, '$.championPoints')::DOUBLE AS points,
           TRY_CAST(json_extract(body, '$.championLevel') AS INTEGER) AS level,
           row_number() OVER (PARTITION BY summoner_id, champion_id
                              ORDER BY fetched_at DESC, json_extract(body, '$.championPoints')::DOUBLE DESC) AS rn
    FROM mastery_payloads
    WHERE champion_id IS NOT NULL AND status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.championPoints') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  ) WHERE rn = 1
)"""

INGEST_MASTERY_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE}, {MASTERY_CTE}
SELECT p.game_id, p.summoner_id, p.champion_id, m.points
FROM player_picks p JOIN mastery m ON m.summoner_id = p.summoner_id AND m.champion_id = p.champion_id
"""


def parse_mastery_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every champion and its points from each summoner's newest whole-list response."""
    return ing.parse_mastery_lists(_payloads(spark, data_dir, "mastery_payloads"))


PARSE_MASTERY_LISTS_SQL = """
WITH lists AS (
  SELECT summoner_id, body FROM (
    SELECT summoner_id, body, row_number() OVER (PARTITION BY summoner_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM mastery_payloads
    WHERE champion_id IS NULL AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
  ) WHERE rn = 1
), entries AS (
  SELECT summoner_id, unnest(json_transform(body, '[{"championId":"INTEGER","championPoints":"DOUBLE"}]')) AS e FROM lists
)
SELECT summoner_id, e.championId AS champion_id, max(e.championPoints) AS points
FROM entries WHERE e.championId IS NOT NULL GROUP BY 1, 2
"""


def mastery_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest single-champion mastery per player and champion, as a batch."""
    return ing.latest_mastery(_payloads(spark, data_dir, "mastery_payloads")).select(
        "summoner_id", "champion_id", "points", "level", "fetched_at"
    )


def player_mastery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's champions with points, total points and best champion."""
    latest = mastery_latest(spark, data_dir)
    return latest.groupBy("summoner_id").agg(
        F.count(F.lit(1)).alias("n_champions"),
        F.sum("points").alias("total_points"),
        F.max(F.struct(F.col("points"), (-F.col("champion_id")).alias("neg"))).alias("_top"),
    ).select("summoner_id", "n_champions", "total_points", (-F.col("_top.neg")).cast("int").alias("top_champion_id"))


PLAYER_MASTERY_PROFILE_SQL = f"""
WITH {MASTERY_CTE}
SELECT summoner_id, CAST(count(*) AS BIGINT) AS n_champions, sum(points) AS total_points,
       CAST(arg_max(champion_id, (points, -champion_id)) AS INT) AS top_champion_id
FROM mastery GROUP BY summoner_id
"""


def mastery_win_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of picks by the player's mastery bucket (floor of log10 points)."""
    picks = ing.player_picks(_kept_games(spark, data_dir))
    rows = ing.attach_mastery(picks, _payloads(spark, data_dir, "mastery_payloads"))
    bucket = F.when(F.col("points") >= 1, F.floor(F.log10("points"))).otherwise(F.lit(0)).cast("int")
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_if("won").alias("wins"),
        F.avg("points").alias("mean_points"),
    ).select("bucket", "picks", "wins", (F.col("wins") / F.col("picks")).alias("rate_win"), "mean_points")


MASTERY_WIN_LINK_SQL = f"""
WITH {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE}, {MASTERY_CTE},
r AS (
  SELECT CAST(CASE WHEN m.points >= 1 THEN floor(log10(m.points)) ELSE 0 END AS INT) AS bucket, p.won, m.points
  FROM player_picks p JOIN mastery m ON m.summoner_id = p.summoner_id AND m.champion_id = p.champion_id
)
SELECT bucket, CAST(count(*) AS BIGINT) AS picks, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS rate_win, avg(points) AS mean_points
FROM r GROUP BY bucket
"""


def approx_distinct_players_per_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (relative standard error 0.05) of distinct players per champion."""
    picks = ingest_player_picks(spark, data_dir)
    return picks.groupBy("champion_id").agg(F.approx_count_distinct("summoner_id", rsd=0.05).alias("players"))


def approx_mastery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of latest points per champion."""
    latest = mastery_latest(spark, data_dir)
    q = F.percentile_approx("points", [0.5, 0.9], 1000)
    return latest.groupBy("champion_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "champion_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
