"""Draft jobs: validation, open roles, candidates, last-pick recommendation and
exhaustive completion of small searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import drafts as dr
from draftwise.operators import stats
from draftwise.operators.assignment import optimal_lineups as best_lineups
from draftwise.operators.catalog import known_ids
from draftwise.operators.ingest import player_points
from draftwise.plans._sql import PICKS_CTE, VALID_CHAMPIONS_CTE
from draftwise.plans.catalog import trait_lookup
from draftwise.plans.models import load_logistic, team_scorer
from draftwise.sources.tables import read_table


def pool_lookup(spark: SparkSession, data_dir: str, lookup=None) -> dr.PoolLookup:
    lookup = lookup or trait_lookup(spark, data_dir)
    return dr.PoolLookup(stats.role_pools(read_table(spark, data_dir, "matches")), lookup)


def draft_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request classified as complete, last_pick or search, or invalid with a reason."""
    return dr.draft_validation(read_table(spark, data_dir, "drafts"), known_ids(read_table(spark, data_dir, "champions")))


def run_draft_validation(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the classification and quarantine the invalid requests with their reason."""
    checked = draft_validation(spark, data_dir)
    checked.write.mode("errorifexists").parquet(f"{out_dir}/draft_validation")
    invalid = read_table(spark, data_dir, "drafts").join(checked.filter("NOT valid").select("request_id", "reason"), "request_id")
    invalid.write.mode("errorifexists").parquet(f"{out_dir}/drafts_quarantine")
    return checked


DRAFT_VALIDATION_SQL = """
WITH unknown AS (
  SELECT DISTINCT request_id FROM (SELECT request_id, unnest(lineup) AS x FROM drafts WHERE lineup IS NOT NULL)
  WHERE x IS NOT NULL AND x <> 0 AND x NOT IN (SELECT champion_id FROM champions WHERE champion_id IS NOT NULL)
), c AS (
  SELECT request_id, lineup,
    CASE WHEN lineup IS NULL THEN 'null_lineup'
         WHEN len(lineup) <> 10 THEN 'wrong_length'
         WHEN list_count(lineup) < len(lineup) THEN 'null_element'
         WHEN request_id IN (SELECT request_id FROM unknown) THEN 'unknown_id'
         WHEN len(list_distinct(list_filter(lineup, lambda x: x <> 0))) < len(list_filter(lineup, lambda x: x <> 0)) THEN 'repeated_champion'
    END AS reason
  FROM drafts
)
SELECT request_id, reason IS NULL AS valid,
  CASE WHEN reason IS NOT NULL THEN NULL
       WHEN len(list_filter(lineup, lambda x: x = 0)) = 0 THEN 'complete'
       WHEN len(list_filter(lineup, lambda x: x = 0)) = 1 AND len(list_filter(lineup[1:5], lambda x: x = 0)) = 1 THEN 'last_pick'
       ELSE 'search' END AS kind,
  reason
FROM c
"""


def open_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each draft's first open own slot, '' when there is none."""
    return dr.open_role(read_table(spark, data_dir, "drafts"))


OPEN_ROLE_SQL = """
SELECT request_id,
  CASE WHEN coalesce(list_position(lineup[1:5], 0), 0) = 0 THEN ''
       ELSE ['top', 'jug', 'mid', 'bot', 'sup'][list_position(lineup[1:5], 0)] END AS role
FROM drafts WHERE lineup IS NOT NULL
"""


def draft_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible champions for each draft's single open own slot."""
    lookup = trait_lookup(spark, data_dir)
    cands = dr.draft_candidates(read_table(spark, data_dir, "drafts"), lookup, pool_lookup(spark, data_dir, lookup))
    return cands.select("request_id", "role", "champion_id")


DRAFT_CANDIDATES_SQL = f"""
WITH {PICKS_CTE}, {VALID_CHAMPIONS_CTE},
pools AS (
  SELECT DISTINCT role, champion_id FROM picks WHERE champion_id IN (SELECT champion_id FROM valid_champions)
), unknown AS (
  SELECT DISTINCT request_id FROM (SELECT request_id, unnest(lineup) AS x FROM drafts WHERE lineup IS NOT NULL)
  WHERE x IS NOT NULL AND x <> 0 AND x NOT IN (SELECT champion_id FROM valid_champions)
), d AS (
  SELECT request_id, lineup, list_position(lineup, 0) AS pos FROM drafts
  WHERE lineup IS NOT NULL AND len(lineup) = 10 AND list_count(lineup) = 10
    AND len(list_filter(lineup, lambda x: x = 0)) = 1 AND list_position(lineup, 0) <= 5
    AND request_id NOT IN (SELECT request_id FROM unknown)
)
SELECT d.request_id, p.role, CAST(p.champion_id AS INT) AS champion_id
FROM d JOIN pools p ON p.role = ['top', 'jug', 'mid', 'bot', 'sup'][d.pos]
WHERE NOT list_contains(d.lineup, p.champion_id)
"""


def recommend_last_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible champion with the best win probability for each last-pick draft."""
    lookup = trait_lookup(spark, data_dir)
    return dr.recommend_last_pick(
        read_table(spark, data_dir, "drafts"), lookup, pool_lookup(spark, data_dir, lookup),
        team_scorer(spark, data_dir, lookup=lookup, vectorized=True, spread=False),
    )


def recommend_player_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best champion for each last-pick draft of a known player, among those the player has mastery on."""
    lookup = trait_lookup(spark, data_dir)
    return dr.recommend_player_pick(
        read_table(spark, data_dir, "drafts"), read_table(spark, data_dir, "draft_players"),
        player_points(read_table(spark, data_dir, "mastery_payloads")), lookup, pool_lookup(spark, data_dir, lookup),
        team_scorer(spark, data_dir, lookup=lookup, vectorized=True, spread=False),
    )


def best_completion_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best completion, by brute force, of search drafts with one or two open slots."""
    lookup = trait_lookup(spark, data_dir)
    completions = dr.exhaustive_completions(read_table(spark, data_dir, "drafts"), lookup, pool_lookup(spark, data_dir, lookup))
    return dr.best_completion(completions, team_scorer(spark, data_dir, lookup=lookup, vectorized=True, spread=False))


def candidate_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five best eligible champions, with win probabilities, of every last-pick draft."""
    lookup = trait_lookup(spark, data_dir)
    return dr.candidate_ranking(
        read_table(spark, data_dir, "drafts"), lookup, pool_lookup(spark, data_dir, lookup),
        team_scorer(spark, data_dir, lookup=lookup, vectorized=True, spread=False), k,
    )


def optimal_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best completion of every open draft under the logistic scorer, however many slots are open."""
    lookup = trait_lookup(spark, data_dir)
    drafts = dr.search_drafts(read_table(spark, data_dir, "drafts"), lookup)
    return best_lineups(drafts, pool_lookup(spark, data_dir, lookup), lookup, load_logistic(spark, data_dir)[1])
