import pytest

from draftwise.plans import ingest
from tests.helpers import assert_same

CASES = [
    ("ingest_accounts", ingest.ingest_accounts, ingest.INGEST_ACCOUNTS_SQL),
    ("ingest_match_ids", ingest.ingest_match_ids, ingest.INGEST_MATCH_IDS_SQL),
    ("queue_mix_per_account", ingest.queue_mix_per_account, ingest.QUEUE_MIX_PER_ACCOUNT_SQL),
    ("recent_ranked", ingest.recent_ranked, ingest.RECENT_RANKED_SQL),
    ("ingest_matches", ingest.ingest_matches, ingest.INGEST_MATCHES_SQL),
    ("ingest_player_picks", ingest.ingest_player_picks, ingest.INGEST_PLAYER_PICKS_SQL),
    ("ingest_quality_report", ingest.ingest_quality_report, ingest.INGEST_QUALITY_REPORT_SQL),
    ("daily_pick_trend", ingest.daily_pick_trend, ingest.DAILY_PICK_TREND_SQL),
    ("patch_win_rates", ingest.patch_win_rates, ingest.PATCH_WIN_RATES_SQL),
    ("late_payloads", ingest.late_payloads, ingest.LATE_PAYLOADS_SQL),
    ("account_match_coverage", ingest.account_match_coverage, ingest.ACCOUNT_MATCH_COVERAGE_SQL),
    ("player_champion_pool", ingest.player_champion_pool, ingest.PLAYER_CHAMPION_POOL_SQL),
    ("ingest_mastery", ingest.ingest_mastery, ingest.INGEST_MASTERY_SQL),
    ("parse_mastery_lists", ingest.parse_mastery_lists, ingest.PARSE_MASTERY_LISTS_SQL),
    ("player_mastery_profile", ingest.player_mastery_profile, ingest.PLAYER_MASTERY_PROFILE_SQL),
    ("mastery_win_link", ingest.mastery_win_link, ingest.MASTERY_WIN_LINK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_approx_distinct_players_within_bound(spark, sf_mid):
    from pyspark.sql import functions as F

    approx = {r[0]: r[1] for r in ingest.approx_distinct_players_per_champion(spark, sf_mid).collect()}
    exact = {
        r[0]: r[1]
        for r in ingest.ingest_player_picks(spark, sf_mid).groupBy("champion_id").agg(F.count_distinct("summoner_id")).collect()
    }
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.15 * v


def test_approx_mastery_quantiles_rank_bound(spark, sf_mid):
    latest = ingest.mastery_latest(spark, sf_mid).collect()
    values = {}
    for r in latest:
        values.setdefault(r["champion_id"], []).append(r["points"])
    got = {r["champion_id"]: r for r in ingest.approx_mastery_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(values)
    for cid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cid]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(1 for v in vs if v < got[cid][col])
            hi = sum(1 for v in vs if v <= got[cid][col])
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_days_are_utc_whatever_the_session_zone(spark, sf_mid):
    from tests.helpers import spark_rows

    want = spark_rows(ingest.ingest_quality_report(spark, sf_mid))
    want_trend = spark_rows(ingest.daily_pick_trend(spark, sf_mid))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert spark_rows(ingest.ingest_quality_report(spark, sf_mid)) == want
        assert spark_rows(ingest.daily_pick_trend(spark, sf_mid)) == want_trend
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
