import pytest
from pyspark.sql import functions as F

from draftwise.operators import features as feat
from draftwise.plans import archive, catalog
from tests.helpers import assert_same

CASES = [
    ("clean_match_archive", archive.clean_match_archive, archive.CLEAN_MATCH_ARCHIVE_SQL),
    ("team_rosters", archive.team_rosters, archive.TEAM_ROSTERS_SQL),
    ("roster_win_rates", archive.roster_win_rates, archive.ROSTER_WIN_RATES_SQL),
    ("load_champion_catalog", catalog.load_champion_catalog, catalog.LOAD_CHAMPION_CATALOG_SQL),
    ("training_examples", catalog.training_examples, catalog.TRAINING_EXAMPLES_SQL),
    ("trait_flag_win_rates", catalog.trait_flag_win_rates, catalog.TRAIT_FLAG_WIN_RATES_SQL),
    ("one_hot_encode", catalog.one_hot_encode, catalog.ONE_HOT_ENCODE_SQL),
    ("champion_trait_profile", catalog.champion_trait_profile, catalog.CHAMPION_TRAIT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_quarantine_reasons(spark, sf_mid):
    from draftwise.operators.archive import clean_match_archive
    from draftwise.sources.tables import read_table

    kept, quarantine = clean_match_archive(read_table(spark, sf_mid, "matches"), read_table(spark, sf_mid, "champions"))
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_slot", "repeated_champion", "conflict"}
    assert kept.join(quarantine, "game_id", "inner").count() == 0


def test_capped_sample_exact_size_and_stable(spark, sf_mid):
    used, _ = feat.usable_matches(
        spark.read.parquet(f"{sf_mid}/matches.parquet"), catalog.trait_lookup(spark, sf_mid)
    )
    total = used.count()
    a = feat.capped_sample(used, 1000, seed=7)
    b = feat.capped_sample(used.repartition(13), 1000, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert len(rows_a) == 1000
    assert rows_a == sorted(map(tuple, b.collect()))
    assert feat.capped_sample(used, total + 50, seed=7).count() == total
    # every sampled row is an input row
    assert a.exceptAll(used).count() == 0


def test_split_by_game(spark, sf_mid):
    split = catalog.train_test_split(spark, sf_mid)
    per_game = split.groupBy("game_id").agg(F.count_distinct("part").alias("k"))
    assert per_game.filter("k > 1").count() == 0
    again = feat.train_test_split(catalog.training_examples(spark, sf_mid).repartition(5)).select("game_id", "part")
    assert split.select("game_id", "part").distinct().exceptAll(again.distinct()).count() == 0


def test_capped_sample_does_not_depend_on_partitioning(spark, sf_mid):
    used, _ = feat.usable_matches(spark.read.parquet(f"{sf_mid}/matches.parquet"), catalog.trait_lookup(spark, sf_mid))
    first = sorted(map(tuple, feat.capped_sample(used, 500, seed=11).collect()))
    again = sorted(map(tuple, feat.capped_sample(used.repartition(6), 500, seed=11).collect()))
    assert first == again and len(first) == 500
