"""Cleaning the match archive and the participant fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import archive, rosters, strength
from draftwise.sources.buckets import read_bucketed
from draftwise.sources.tables import read_table, table_path


def clean_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trustworthy row per game of the match archive."""
    kept, _ = archive.clean_match_archive(read_table(spark, data_dir, "matches"), read_table(spark, data_dir, "champions"))
    return kept


def run_clean_match_archive(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned match table to ``out_dir/matches`` and every row of a
    rejected game, with its reason, to ``out_dir/matches_quarantine``."""
    kept, quarantine = archive.clean_match_archive(
        read_table(spark, data_dir, "matches"), read_table(spark, data_dir, "champions")
    )
    kept.write.mode("errorifexists").parquet(f"{out_dir}/matches")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/matches_quarantine")
    return kept, quarantine


CLEAN_MATCH_ARCHIVE_SQL = """
WITH chk AS (
  SELECT *,
    (win_top IS NOT NULL AND win_jug IS NOT NULL AND win_mid IS NOT NULL AND win_bot IS NOT NULL AND win_sup IS NOT NULL
     AND fail_top IS NOT NULL AND fail_jug IS NOT NULL AND fail_mid IS NOT NULL AND fail_bot IS NOT NULL AND fail_sup IS NOT NULL
     AND win_top IN (SELECT champion_id FROM champions) AND win_jug IN (SELECT champion_id FROM champions)
     AND win_mid IN (SELECT champion_id FROM champions) AND win_bot IN (SELECT champion_id FROM champions)
     AND win_sup IN (SELECT champion_id FROM champions) AND fail_top IN (SELECT champion_id FROM champions)
     AND fail_jug IN (SELECT champion_id FROM champions) AND fail_mid IN (SELECT champion_id FROM champions)
     AND fail_bot IN (SELECT champion_id FROM champions) AND fail_sup IN (SELECT champion_id FROM champions)
     AND len(list_distinct([win_top, win_jug, win_mid, win_bot, win_sup, fail_top, fail_jug, fail_mid, fail_bot, fail_sup])) = 10
    ) AS sound
  FROM matches
)
SELECT game_id, any_value(win_top) AS win_top, any_value(win_jug) AS win_jug, any_value(win_mid) AS win_mid,
       any_value(win_bot) AS win_bot, any_value(win_sup) AS win_sup, any_value(fail_top) AS fail_top,
       any_value(fail_jug) AS fail_jug, any_value(fail_mid) AS fail_mid, any_value(fail_bot) AS fail_bot,
       any_value(fail_sup) AS fail_sup
FROM chk GROUP BY game_id
HAVING bool_and(sound)
   AND count(DISTINCT [win_top, win_jug, win_mid, win_bot, win_sup, fail_top, fail_jug, fail_mid, fail_bot, fail_sup]) = 1
"""


def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Participants and their outcomes, which join in place where both were written in buckets."""
    return tuple(read_bucketed(spark, table_path(data_dir, name)) for name in ("participants", "participant_stats"))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's champions per side and outcome, ranked by game."""
    return rosters.team_rosters(*_facts(spark, data_dir))


TEAM_ROSTERS_SQL = """
WITH j AS (
  SELECT p.id, p.matchid, p.championid, s.win
  FROM participants p JOIN participant_stats s ON p.id = s.id
  WHERE s.win IS NOT NULL AND p.championid IS NOT NULL
), g AS (
  SELECT matchid, win, list(championid ORDER BY id, championid) AS champions, CAST(count(*) AS INT) AS size
  FROM j GROUP BY matchid, win
)
SELECT matchid, win, champions, size, CAST(row_number() OVER (ORDER BY matchid, win) AS BIGINT) AS rank FROM g
"""


def roster_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per champion win rate from participant and outcome facts."""
    return rosters.roster_win_rates(*_facts(spark, data_dir))


ROSTER_WIN_RATES_SQL = """
WITH r AS (
  SELECT id, min(win) AS win FROM participant_stats WHERE win IS NOT NULL GROUP BY id HAVING min(win) = max(win)
)
SELECT CAST(p.championid AS INT) AS champion_id, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE r.win = 1) AS BIGINT) AS wins,
       count(*) FILTER (WHERE r.win = 1) / count(*) AS rate_win
FROM participants p JOIN r ON p.id = r.id
WHERE p.championid IS NOT NULL AND NOT isnan(p.championid) AND p.championid = floor(p.championid)
GROUP BY 1
"""


def champion_cores(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Groups of three to five champions that often play on one side, with their win rate."""
    return rosters.champion_cores(*_facts(spark, data_dir), min_games)


CHAMPION_CORES_SQL = """
WITH r AS (
  SELECT id, min(win) AS win FROM participant_stats WHERE win IS NOT NULL GROUP BY id HAVING min(win) = max(win)
), sides AS (
  SELECT matchid, win, list_sort(list(DISTINCT CAST(championid AS INT))) AS side
  FROM participants p JOIN r ON p.id = r.id
  WHERE championid IS NOT NULL AND NOT isnan(championid) AND championid = floor(championid)
  GROUP BY matchid, win HAVING count(*) = 5 AND count(DISTINCT championid) = 5
), masks AS (SELECT range AS mask FROM range(32) WHERE bit_count(CAST(range AS INT)) >= 3),
sets AS (
  SELECT win, list_filter(side, lambda c, i: (mask >> (i - 1)) & 1 = 1) AS champions FROM sides, masks
)
SELECT champions, CAST(len(champions) AS INT) AS size, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE win = 1) AS BIGINT) AS wins, count(*) FILTER (WHERE win = 1) / count(*) AS rate_win
FROM sets GROUP BY champions HAVING count(*) >= 10
"""


def champion_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each champion's own strength, adjusted for the team-mates and opponents it played with."""
    return strength.adjusted_strength(clean_match_archive(spark, data_dir), read_table(spark, data_dir, "champions"))
