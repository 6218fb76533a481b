"""Champion catalog and training-feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators import catalog as cat
from draftwise.operators import features as feat
from draftwise.plans._sql import PICKS_CTE, VALID_CHAMPIONS_CTE
from draftwise.sources.tables import read_table


def load_champion_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid champions with their 50 decoded trait flags."""
    return cat.load_catalog(read_table(spark, data_dir, "champions"))


def run_load_champion_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the decoded catalog and the quarantine of invalid champions."""
    catalog, quarantine = cat.validate_catalog(read_table(spark, data_dir, "champions"))
    catalog.write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/catalog_quarantine")
    return catalog, quarantine


LOAD_CHAMPION_CATALOG_SQL = f"""
WITH {VALID_CHAMPIONS_CTE}
SELECT CAST(champion_id AS INT) AS champion_id, name,
       list_transform(string_split(p || q || w || e || r, ''), lambda x: CAST(x AS INT)) AS traits
FROM valid_champions
"""


def trait_lookup(spark: SparkSession, data_dir: str) -> cat.TraitLookup:
    return cat.TraitLookup(load_champion_catalog(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrored 500-feature examples of every match row whose slots are all valid champions."""
    examples, _ = feat.training_examples(read_table(spark, data_dir, "matches"), trait_lookup(spark, data_dir))
    return examples


def training_examples_with_quarantine(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The examples and the match rows set aside for null or unknown champions."""
    return feat.training_examples(read_table(spark, data_dir, "matches"), trait_lookup(spark, data_dir))


def run_training_examples(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the examples and the quarantine of match rows with null or unknown champions."""
    examples, quarantine = training_examples_with_quarantine(spark, data_dir)
    examples.write.mode("errorifexists").parquet(f"{out_dir}/training_examples")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/matches_quarantine")
    return examples, quarantine


TRAINING_EXAMPLES_SQL = f"""
WITH {VALID_CHAMPIONS_CTE},
t AS (SELECT champion_id, p || q || w || e || r AS d FROM valid_champions),
used AS (
  SELECT m.* FROM matches m
  WHERE win_top IN (SELECT champion_id FROM t) AND win_jug IN (SELECT champion_id FROM t)
    AND win_mid IN (SELECT champion_id FROM t) AND win_bot IN (SELECT champion_id FROM t)
    AND win_sup IN (SELECT champion_id FROM t) AND fail_top IN (SELECT champion_id FROM t)
    AND fail_jug IN (SELECT champion_id FROM t) AND fail_mid IN (SELECT champion_id FROM t)
    AND fail_bot IN (SELECT champion_id FROM t) AND fail_sup IN (SELECT champion_id FROM t)
), lineups AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT game_id, 1.0 AS label, [win_top, win_jug, win_mid, win_bot, win_sup, fail_top, fail_jug, fail_mid, fail_bot, fail_sup] AS l FROM used
    UNION ALL
    SELECT game_id, 0.0, [fail_top, fail_jug, fail_mid, fail_bot, fail_sup, win_top, win_jug, win_mid, win_bot, win_sup] FROM used
  )
), seats AS (
  SELECT rid, game_id, label, unnest(l) AS champion_id, unnest(range(10)) AS pos FROM lineups
), joined AS (
  SELECT rid, game_id, label, string_agg(t.d, '' ORDER BY pos) AS s
  FROM seats JOIN t ON t.champion_id = seats.champion_id GROUP BY rid, game_id, label
)
SELECT game_id, CAST(label AS DOUBLE) AS label, list_transform(string_split(s, ''), lambda c: CAST(c AS DOUBLE)) AS features
FROM joined
"""


def trait_flag_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of a side by its advantage in each trait flag."""
    return feat.trait_flag_win_rates(read_table(spark, data_dir, "matches"), trait_lookup(spark, data_dir))


TRAIT_FLAG_WIN_RATES_SQL = f"""
WITH {VALID_CHAMPIONS_CTE},
flags AS (SELECT range AS flag FROM range(10)),
cf AS (
  SELECT champion_id, flag,
         CAST(substr(p, flag + 1, 1) AS INT) + CAST(substr(q, flag + 1, 1) AS INT) + CAST(substr(w, flag + 1, 1) AS INT)
         + CAST(substr(e, flag + 1, 1) AS INT) + CAST(substr(r, flag + 1, 1) AS INT) AS cnt
  FROM valid_champions, flags
),
used AS (
  SELECT row_number() OVER () AS rid, m.* FROM matches m
  WHERE win_top IN (SELECT champion_id FROM valid_champions) AND win_jug IN (SELECT champion_id FROM valid_champions)
    AND win_mid IN (SELECT champion_id FROM valid_champions) AND win_bot IN (SELECT champion_id FROM valid_champions)
    AND win_sup IN (SELECT champion_id FROM valid_champions) AND fail_top IN (SELECT champion_id FROM valid_champions)
    AND fail_jug IN (SELECT champion_id FROM valid_champions) AND fail_mid IN (SELECT champion_id FROM valid_champions)
    AND fail_bot IN (SELECT champion_id FROM valid_champions) AND fail_sup IN (SELECT champion_id FROM valid_champions)
),
seats AS (
  SELECT rid, true AS won, unnest([win_top, win_jug, win_mid, win_bot, win_sup]) AS champion_id FROM used
  UNION ALL
  SELECT rid, false, unnest([fail_top, fail_jug, fail_mid, fail_bot, fail_sup]) FROM used
),
side AS (
  SELECT s.rid, s.won, cf.flag, sum(cf.cnt) AS cnt FROM seats s JOIN cf ON cf.champion_id = s.champion_id
  GROUP BY s.rid, s.won, cf.flag
),
diffs AS (
  SELECT a.flag, a.cnt - b.cnt AS diff, a.won FROM side a JOIN side b ON a.rid = b.rid AND a.flag = b.flag AND a.won <> b.won
)
SELECT CAST(flag AS INT) AS flag, CAST(diff AS INT) AS diff, CAST(count(*) AS BIGINT) AS sides,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins, count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM diffs GROUP BY flag, diff
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of each participant's position and role, last category dropped."""
    return feat.one_hot(read_table(spark, data_dir, "participants"), ["position", "role"], key="id")


ONE_HOT_ENCODE_SQL = """
WITH cats AS (
  SELECT (SELECT list_sort(list(DISTINCT position)) FROM participants WHERE position IS NOT NULL) AS pc,
         (SELECT list_sort(list(DISTINCT role)) FROM participants WHERE role IS NOT NULL) AS rc
)
SELECT id,
       list_transform(range(len(pc) - 1), lambda i: CASE WHEN i = list_position(pc, position) - 1 THEN 1.0 ELSE 0.0 END) AS position_vec,
       list_transform(range(len(rc) - 1), lambda i: CASE WHEN i = list_position(rc, role) - 1 THEN 1.0 ELSE 0.0 END) AS role_vec
FROM participants, cats
"""


def capped_sample(spark: SparkSession, data_dir: str, n: int = 30000, seed: int = 1234) -> DataFrame:
    """Seeded sample of exactly ``min(n, count)`` usable match rows."""
    used, _ = feat.usable_matches(read_table(spark, data_dir, "matches"), trait_lookup(spark, data_dir))
    return feat.capped_sample(used, n, seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Training examples tagged ``train`` or ``test`` by a seeded hash of the game id."""
    return feat.train_test_split(training_examples(spark, data_dir), (0.8, 0.2), seed).select("game_id", "label", "part")


def champion_trait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid champion's 50 trait flags beside its picks and win rate.

    Champions never picked get zero counts and a null win rate.
    """
    from draftwise.operators.picks import to_picks
    from draftwise.operators.stats import outcome_counts

    counts = outcome_counts(to_picks(read_table(spark, data_dir, "matches")))
    return load_champion_catalog(spark, data_dir).join(counts, "champion_id", "left").select(
        "champion_id",
        "name",
        "traits",
        F.coalesce(F.col("count_total"), F.lit(0)).alias("count_total"),
        F.coalesce(F.col("count_win"), F.lit(0)).alias("count_win"),
        (F.col("count_win") / F.col("count_total")).alias("rate_win"),
    )


CHAMPION_TRAIT_PROFILE_SQL = f"""
WITH {VALID_CHAMPIONS_CTE}, {PICKS_CTE},
counts AS (
  SELECT champion_id, count(*) AS count_total, count(*) FILTER (WHERE won) AS count_win
  FROM picks WHERE champion_id IS NOT NULL GROUP BY champion_id
)
SELECT CAST(v.champion_id AS INT) AS champion_id, v.name,
       list_transform(string_split(v.p || v.q || v.w || v.e || v.r, ''), lambda x: CAST(x AS INT)) AS traits,
       CAST(coalesce(c.count_total, 0) AS BIGINT) AS count_total, CAST(coalesce(c.count_win, 0) AS BIGINT) AS count_win,
       c.count_win / c.count_total AS rate_win
FROM valid_champions v LEFT JOIN counts c ON c.champion_id = v.champion_id
"""
