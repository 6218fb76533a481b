import pytest

from draftwise.plans import statistics as st
from tests.helpers import assert_same

CASES = [
    ("champion_leaderboard", st.champion_leaderboard, st.CHAMPION_LEADERBOARD_SQL),
    ("champion_stats_one_sided", st.champion_stats_one_sided, st.CHAMPION_STATS_ONE_SIDED_SQL),
    ("pick_rates", st.pick_rates, st.PICK_RATES_SQL),
    ("win_rates", st.win_rates, st.WIN_RATES_SQL),
    ("fail_rates", st.fail_rates, st.FAIL_RATES_SQL),
    ("match_totals", st.match_totals, st.MATCH_TOTALS_SQL),
    ("to_picks", st.to_picks, st.TO_PICKS_SQL),
    ("side_lineups", st.side_lineups, st.SIDE_LINEUPS_SQL),
    ("role_pools", st.role_pools, st.ROLE_POOLS_SQL),
    ("role_pool", st.role_pool, st.ROLE_POOL_SQL),
    ("champion_role_stats", st.champion_role_stats, st.CHAMPION_ROLE_STATS_SQL),
    ("lane_matchups", st.lane_matchups, st.LANE_MATCHUPS_SQL),
    ("counter_picks", st.counter_picks, st.COUNTER_PICKS_SQL),
    ("duo_synergy", st.duo_synergy, st.DUO_SYNERGY_SQL),
    ("champion_presence", st.champion_presence, st.CHAMPION_PRESENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)
