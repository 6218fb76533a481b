"""Jobs that start from crawled profiles: the whole ingest in one run, and the
requests that are still open."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators import crawl
from draftwise.operators import ingest as ing
from draftwise.plans.crawl import CRAWL_LINKS_CTE
from draftwise.plans.ingest import ACCOUNTS_CTE, MASTERY_CTE, MATCH_OUTCOMES_CTE, PLAYER_PICKS_CTE, REFS_CTE
from draftwise.sources.snapshots import write_snapshot
from draftwise.sources.tables import read_table


def _request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``request_key``: the names of all linked profiles as they are requested."""
    links = crawl.profile_links(read_table(spark, data_dir, "profile_pages"))
    return crawl.profile_names(links).select(_request_key("name")).distinct()


def _request_key(name: str):
    """Space, ``+`` and ``_`` stand for each other in requested names."""
    return F.translate(name, " +", "__").alias("request_key")


def profile_ingest(spark: SparkSession, data_dir: str, keep: Callable[[str, DataFrame], DataFrame], as_of=None) -> DataFrame:
    """Follow linked profiles to accounts, recent ranked games, match rows and mastery.

    Each stage covers only what the one before it found, by semi joins on the
    key. ``keep`` takes each stage's name and table and returns the table that
    later stages go on with, so that a run can store it first. Without ``as_of``
    games count back from the newest match list. Returns the last stage.
    """
    payloads = read_table(spark, data_dir, "account_payloads")
    answered = ing.parse_accounts(payloads).where("reason IS NULL").select("summoner_id", _request_key("request_name"))
    asked = answered.join(_request_names(spark, data_dir), "request_key", "left_semi").select("summoner_id").distinct()
    accounts = keep("account", ing.ingest_accounts(payloads)[0].join(asked, "summoner_id", "left_semi"))

    lists = read_table(spark, data_dir, "matchlist_payloads")
    cutoff = F.lit(as_of).cast("timestamp") if as_of is not None else lists.select(F.max("fetched_at")).scalar()
    games = keep("matchId", ing.recent_ranked(ing.ingest_match_ids(lists), accounts, cutoff).select("game_id").distinct())

    # Responses are parsed where they are read; only those that are rejected are joined with their body.
    parsed = ing.parse_matches(read_table(spark, data_dir, "match_payloads"))
    kept = ing.latest_valid(parsed).join(games, "game_id", "left_semi")
    keep("match", ing.pivot_matches(kept))
    rejected = parsed.where("outcome != 'valid'").join(games, "game_id", "left_semi")
    keep("match_quarantine", rejected.select("game_id", "fetched_at", "status", "body", F.col("outcome").alias("reason")))

    picks = ing.player_picks(kept).select("game_id", "summoner_id", "champion_id")
    mastery = ing.attach_mastery(picks, read_table(spark, data_dir, "mastery_payloads"))
    return keep("champion", mastery.select("game_id", "summoner_id", "champion_id", "points"))


def ingest_from_profiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mastery of every player in the recent ranked games of all linked profiles."""
    return profile_ingest(spark, data_dir, lambda _, df: df, as_of)


def run_ingest_from_profiles(spark: SparkSession, data_dir: str, out_root: str, run_date: dt.date | str) -> DataFrame:
    """Write every stage (``account``, ``matchId``, ``match``, ``champion``) and the
    rejected match responses under ``run_date``; a rerun replaces that date."""
    stored = lambda kind, df: spark.read.schema(df.schema).parquet(write_snapshot(df, out_root, kind, run_date))
    return profile_ingest(spark, data_dir, stored)


PROFILE_NAMES_CTE = f"""{CRAWL_LINKS_CTE}, request_names AS (
  SELECT DISTINCT translate(CASE WHEN strpos(link_url, '=') > 0 THEN substring(link_url, strpos(link_url, '=') + 1) ELSE link_url END,
                            ' +', '__') AS request_key
  FROM crawl_links
)"""

INGEST_FROM_PROFILES_SQL = f"""
WITH {PROFILE_NAMES_CTE}, {ACCOUNTS_CTE}, {REFS_CTE}, {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE}, {MASTERY_CTE},
found AS (
  SELECT account_id FROM accounts WHERE summoner_id IN (
    SELECT summoner_id FROM accounts_good WHERE translate(request_name, ' +', '__') IN (SELECT request_key FROM request_names)
  )
), games AS (
  SELECT DISTINCT game_id FROM refs
  WHERE queue = 420 AND account_id IN (SELECT account_id FROM found)
    AND played_at >= (SELECT max(fetched_at) FROM matchlist_payloads) - INTERVAL 7 DAY
    AND played_at < (SELECT max(fetched_at) FROM matchlist_payloads)
)
SELECT p.game_id, p.summoner_id, p.champion_id, m.points
FROM player_picks p JOIN mastery m ON m.summoner_id = p.summoner_id AND m.champion_id = p.champion_id
WHERE p.game_id IN (SELECT game_id FROM games)
"""


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that the ingest still has to send: known names, accounts, games and masteries without an answer."""
    accounts, lists, matches, mastery = (
        read_table(spark, data_dir, f"{kind}_payloads") for kind in ("account", "matchlist", "match", "mastery")
    )
    picks = ing.player_picks(ing.latest_valid(ing.parse_matches(matches)))
    ranked = ing.ingest_match_ids(lists).where("queue = 420")
    found = {
        "account": (_request_names(spark, data_dir), accounts.withColumn("request_key", _request_key("request_name")), "request_key"),
        "match_list": (ing.ingest_accounts(accounts)[0], lists, "account_id"),
        "match": (ranked, matches, "game_id"),
        "mastery": (picks, mastery, "summoner_id"),
    }
    backlog = None
    for kind, (known, responses, key) in found.items():
        champion = ["champion_id"] if kind == "mastery" else []
        rows = ing.unanswered(known, responses, [key, *champion]).select(
            F.lit(kind).alias("kind"), F.col(key).cast("string").alias("request_key"),
            (F.col("champion_id") if champion else F.lit(None).cast("int")).alias("champion_id"), "tries",
        )
        backlog = rows if backlog is None else backlog.unionByName(rows)
    return backlog


FETCH_BACKLOG_SQL = f"""
WITH {PROFILE_NAMES_CTE}, {ACCOUNTS_CTE}, {REFS_CTE}, {MATCH_OUTCOMES_CTE}, {PLAYER_PICKS_CTE},
known AS (
  SELECT 'account' AS kind, request_key, CAST(NULL AS INT) AS champion_id FROM request_names
  UNION SELECT 'match_list', account_id, NULL FROM accounts
  UNION SELECT 'match', CAST(game_id AS VARCHAR), NULL FROM refs WHERE queue = 420
  UNION SELECT 'mastery', summoner_id, champion_id FROM player_picks WHERE champion_id IS NOT NULL
), responses AS (
  SELECT DISTINCT 'account' AS kind, translate(request_name, ' +', '__') AS request_key, CAST(NULL AS INT) AS champion_id,
         request_name AS asked, fetched_at, status, body FROM account_payloads
  UNION ALL SELECT DISTINCT 'match_list', account_id, NULL, '', fetched_at, status, body FROM matchlist_payloads
  UNION ALL SELECT DISTINCT 'match', CAST(game_id AS VARCHAR), NULL, '', fetched_at, status, body FROM match_payloads
  UNION ALL SELECT DISTINCT 'mastery', summoner_id, champion_id, '', fetched_at, status, body FROM mastery_payloads
            WHERE champion_id IS NOT NULL
), answers AS (
  SELECT kind, request_key, champion_id, count(*) AS tries,
         bool_or(CASE WHEN status = 200 THEN coalesce(json_valid(body), false) ELSE status <> 429 END) AS settled
  FROM responses GROUP BY ALL
)
SELECT k.kind, k.request_key, k.champion_id, CAST(coalesce(a.tries, 0) AS BIGINT) AS tries
FROM known k LEFT JOIN answers a
  ON a.kind = k.kind AND a.request_key = k.request_key AND a.champion_id IS NOT DISTINCT FROM k.champion_id
WHERE k.request_key IS NOT NULL AND NOT coalesce(a.settled, false)
"""
