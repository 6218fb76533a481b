"""Statistics jobs over the match archive: leaderboard, rates, totals, pools,
matchups, pairs and presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import picks as picks_ops
from draftwise.operators import stats
from draftwise.plans._sql import PICKS_CTE
from draftwise.sources.csv import write_csv
from draftwise.sources.tables import read_table
from draftwise.sources.views import register_views


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matches")


def champion_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per champion wins, losses, picks and rates, named and ranked by win rate.

    Only champions that both won and lost and are in the catalog get a row;
    the pick rate divides by every slot of every match row.
    """
    return stats.champion_stats(_matches(spark, data_dir), read_table(spark, data_dir, "champions"))


def run_champion_leaderboard(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Compute the leaderboard and write it as header CSV in rank order."""
    board = champion_leaderboard(spark, data_dir)
    write_csv(board, out_path, order_by=["rank"])
    return board


CHAMPION_LEADERBOARD_SQL = f"""
WITH {PICKS_CTE},
counts AS (
  SELECT champion_id, count(*) FILTER (WHERE won) AS count_win, count(*) FILTER (WHERE NOT won) AS count_fail
  FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id
),
rated AS (
  SELECT c.champion_id, ch.name, c.count_win, c.count_fail, c.count_win + c.count_fail AS count_total,
         c.count_win / (c.count_win + c.count_fail) AS rate_win,
         c.count_fail / (c.count_win + c.count_fail) AS rate_fail,
         (c.count_win + c.count_fail) / (SELECT 10 * count(*) FROM matches) AS rate_pick
  FROM counts c JOIN champions ch ON ch.champion_id = c.champion_id
  WHERE c.count_win > 0 AND c.count_fail > 0
)
SELECT CAST(champion_id AS INT) AS champion_id, name, CAST(count_win AS BIGINT) AS count_win,
       CAST(count_fail AS BIGINT) AS count_fail, CAST(count_total AS BIGINT) AS count_total,
       rate_win, rate_fail, rate_pick,
       CAST(row_number() OVER (ORDER BY rate_win DESC, champion_id) AS INT) AS rank
FROM rated
"""


def champion_stats_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard, also listing champions that only won or only lost."""
    return stats.champion_stats(
        _matches(spark, data_dir), read_table(spark, data_dir, "champions"), both_outcomes=False
    )


CHAMPION_STATS_ONE_SIDED_SQL = CHAMPION_LEADERBOARD_SQL.replace(
    "WHERE c.count_win > 0 AND c.count_fail > 0", "WHERE c.count_win + c.count_fail > 0"
)


def pick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all picks taken by each champion id, catalog or not."""
    return stats.pick_rates(_matches(spark, data_dir))


PICK_RATES_SQL = f"""
WITH {PICKS_CTE}
SELECT CAST(champion_id AS INT) AS champion_id, CAST(count(*) AS BIGINT) AS count_total,
       count(*) / (SELECT 10 * count(*) FROM matches) AS rate_pick
FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id
"""


def win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of every champion id that won at least once."""
    return stats.win_rates(_matches(spark, data_dir))


WIN_RATES_SQL = f"""
WITH {PICKS_CTE}
SELECT CAST(champion_id AS INT) AS champion_id, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS count_win,
       CAST(count(*) AS BIGINT) AS count_total, count(*) FILTER (WHERE won) / count(*) AS rate_win
FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id HAVING count(*) FILTER (WHERE won) > 0
"""


def fail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss rate of every champion id that lost at least once."""
    return stats.fail_rates(_matches(spark, data_dir))


FAIL_RATES_SQL = f"""
WITH {PICKS_CTE}
SELECT CAST(champion_id AS INT) AS champion_id, CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS count_fail,
       CAST(count(*) AS BIGINT) AS count_total, count(*) FILTER (WHERE NOT won) / count(*) AS rate_fail
FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id HAVING count(*) FILTER (WHERE NOT won) > 0
"""


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, distinct games, distinct champions, picks and null picks."""
    return stats.match_totals(_matches(spark, data_dir))


MATCH_TOTALS_SQL = f"""
WITH {PICKS_CTE}
SELECT CAST((SELECT count(*) FROM matches) AS BIGINT) AS n_matches,
       CAST((SELECT count(DISTINCT game_id) FROM matches) AS BIGINT) AS n_distinct_games,
       CAST(count(DISTINCT champion_id) AS BIGINT) AS n_champions,
       CAST(count(*) AS BIGINT) AS n_picks,
       CAST(count(*) FILTER (WHERE champion_id IS NULL) AS BIGINT) AS n_null_picks
FROM picks
"""


def to_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten pick rows per match row."""
    return picks_ops.to_picks(_matches(spark, data_dir))


TO_PICKS_SQL = f"""
WITH {PICKS_CTE}
SELECT game_id, CAST(slot AS INT) AS slot, role, won, CAST(champion_id AS INT) AS champion_id FROM picks
"""


def side_lineups(spark: SparkSession, data_dir: str, won: bool = True) -> DataFrame:
    """The winning side's five champions of every match row (``won=False``: the losing side)."""
    return picks_ops.side_lineups(_matches(spark, data_dir), won)


SIDE_LINEUPS_SQL = """
SELECT game_id, win_top AS top, win_jug AS jug, win_mid AS mid, win_bot AS bot, win_sup AS sup FROM matches
"""


def role_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions seen in each role on either side of any match."""
    return stats.role_pools(_matches(spark, data_dir))


def run_role_pools(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Compute the role pools and write them as Parquet."""
    pools = role_pools(spark, data_dir)
    pools.write.mode("errorifexists").parquet(out_path)
    return pools


ROLE_POOLS_SQL = f"""
WITH {PICKS_CTE}
SELECT DISTINCT role, CAST(champion_id AS INT) AS champion_id FROM picks WHERE champion_id IS NOT NULL
"""


def role_pool(spark: SparkSession, data_dir: str, role: str = "Mid") -> DataFrame:
    """One role's pool; the role is matched ignoring case and outer spaces."""
    return stats.role_pool(role_pools(spark, data_dir), role)


ROLE_POOL_SQL = f"""
WITH {PICKS_CTE}
SELECT DISTINCT CAST(champion_id AS INT) AS champion_id FROM picks WHERE champion_id IS NOT NULL AND role = 'mid'
"""


def champion_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and picks of each catalog champion in each role."""
    return stats.champion_role_stats(_matches(spark, data_dir), read_table(spark, data_dir, "champions"))


CHAMPION_ROLE_STATS_SQL = f"""
WITH {PICKS_CTE},
counts AS (
  SELECT champion_id, role, count(*) FILTER (WHERE won) AS count_win, count(*) FILTER (WHERE NOT won) AS count_fail,
         count(*) AS count_total
  FROM picks WHERE champion_id IN (SELECT champion_id FROM champions) GROUP BY champion_id, role
)
SELECT CAST(champion_id AS INT) AS champion_id, role, CAST(count_win AS BIGINT) AS count_win,
       CAST(count_fail AS BIGINT) AS count_fail, CAST(count_total AS BIGINT) AS count_total,
       count_win / count_total AS rate_win,
       count_total / sum(count_total) OVER (PARTITION BY champion_id) AS role_share
FROM counts
"""


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head record of champions facing each other in the same role."""
    return stats.lane_matchups(_matches(spark, data_dir))


LANE_MATCHUPS_SQL = """
WITH duels AS (
  SELECT 'top' AS role, win_top AS w, fail_top AS l FROM matches
  UNION ALL SELECT 'jug', win_jug, fail_jug FROM matches
  UNION ALL SELECT 'mid', win_mid, fail_mid FROM matches
  UNION ALL SELECT 'bot', win_bot, fail_bot FROM matches
  UNION ALL SELECT 'sup', win_sup, fail_sup FROM matches
), valid AS (
  SELECT * FROM duels WHERE w IS NOT NULL AND l IS NOT NULL AND w <> l
), views AS (
  SELECT role, w AS champion_id, l AS opponent_id, 1 AS won FROM valid
  UNION ALL SELECT role, l, w, 0 FROM valid
)
SELECT role, CAST(champion_id AS INT) AS champion_id, CAST(opponent_id AS INT) AS opponent_id,
       CAST(count(*) AS BIGINT) AS games, CAST(sum(won) AS BIGINT) AS wins
FROM views GROUP BY role, champion_id, opponent_id
"""


def counter_picks(spark: SparkSession, data_dir: str, min_games: int = 20) -> DataFrame:
    """Per champion and role, the opponent with the best record against it."""
    return stats.counter_picks(stats.lane_matchups(_matches(spark, data_dir)), min_games)


COUNTER_PICKS_SQL = f"""
WITH m AS ({LANE_MATCHUPS_SQL}),
e AS (
  SELECT role, champion_id, opponent_id, games, (games - wins) / games AS rate FROM m
  WHERE games >= 20 AND opponent_id <> champion_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY role, champion_id ORDER BY rate DESC, games DESC, opponent_id) AS rn FROM e
)
SELECT role, champion_id, CAST(opponent_id AS INT) AS counter_id, games, rate AS counter_win_rate
FROM ranked WHERE rn = 1
"""


def duo_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and wins of every pair of champions on the same side."""
    return stats.duo_synergy(_matches(spark, data_dir))


def _side_pairs_sql(prefix: str, won: int) -> str:
    roles = ["top", "jug", "mid", "bot", "sup"]
    return "\n  UNION ALL ".join(
        f"SELECT rid, {won} AS won, least({prefix}_{a}, {prefix}_{b}) AS a, greatest({prefix}_{a}, {prefix}_{b}) AS b FROM m"
        for i, a in enumerate(roles)
        for b in roles[i + 1 :]
    )


DUO_SYNERGY_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS rid, * FROM matches),
pairs AS (
  {_side_pairs_sql('win', 1)}
  UNION ALL {_side_pairs_sql('fail', 0)}
), side_pairs AS (
  SELECT DISTINCT rid, won, a, b FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
)
SELECT CAST(a AS INT) AS champion_a, CAST(b AS INT) AS champion_b, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(won) AS BIGINT) AS wins, sum(won) / count(*) AS rate_win
FROM side_pairs GROUP BY a, b
"""


def duo_synergy_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of every same-side pair against the rate expected of its two champions alone."""
    return stats.duo_synergy_lift(_matches(spark, data_dir))


def champion_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct games in which each champion appears."""
    return stats.champion_presence(_matches(spark, data_dir))


CHAMPION_PRESENCE_SQL = f"""
WITH {PICKS_CTE}
SELECT CAST(champion_id AS INT) AS champion_id, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       count(DISTINCT game_id) / (SELECT count(DISTINCT game_id) FROM matches) AS presence
FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id
"""


def sql_statistics(
    spark: SparkSession, data_dir: str, statement: str = "SELECT * FROM champion_stats ORDER BY rate_win DESC"
) -> DataFrame:
    """Answer a SQL statement over the views ``matches``, ``pick_counts`` and ``champion_stats``.

    The views stay open in the session for further statements.
    """
    register_views(spark, data_dir)
    return spark.sql(statement)


SQL_STATISTICS_SQL = f"SELECT * EXCLUDE (rank) FROM ({CHAMPION_LEADERBOARD_SQL})"
