"""The ingest that starts from profiles, and the backlog of open requests."""

import pytest

from draftwise.operators import ingest as ing
from draftwise.plans import ingest, profiles
from draftwise.sources.snapshots import read_snapshot
from tests.helpers import assert_same, spark_rows

CASES = [
    ("ingest_from_profiles", profiles.ingest_from_profiles, profiles.INGEST_FROM_PROFILES_SQL),
    ("fetch_backlog", profiles.fetch_backlog, profiles.FETCH_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_every_stage_is_stored_and_a_rerun_replaces_its_date(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.1"
    for _ in range(2):
        found = profiles.run_ingest_from_profiles(spark, d, scratch_dir, "2026-06-01")
    stage = lambda kind: read_snapshot(spark, scratch_dir, kind, "2026-06-01").drop("run_date")
    assert spark_rows(stage("champion")) == spark_rows(found) == spark_rows(profiles.ingest_from_profiles(spark, d))
    assert found.count() > 0
    games = {r.game_id for r in stage("matchId").collect()}
    assert {r.game_id for r in stage("match").collect()} | {r.game_id for r in stage("match_quarantine").collect()} <= games
    assert set(spark_rows(stage("account"))) <= set(spark_rows(ingest.ingest_accounts(spark, d)))
    assert set(spark_rows(found)) <= set(spark_rows(ingest.ingest_mastery(spark, d)))


def test_nothing_found_is_no_error(spark, sf_small):
    assert profiles.ingest_from_profiles(spark, sf_small, as_of="2000-01-01").count() == 0


def test_which_responses_settle_a_request(spark):
    rows = [  # made-up responses
        ("ok", 200, "{}"), ("list", 200, "[]"), ("cut", 200, '{"a": [1'), ("empty", 200, None), ("gone", 404, None),
        ("busy", 429, "{}"), ("busy", 429, "{}"), ("busy", 429, "{ }"), ("later", 429, None), ("later", 200, '{"a": 1}'),
    ]
    responses = spark.createDataFrame(rows, "key string, status int, body string")
    known = spark.createDataFrame([(r[0],) for r in rows] + [("new",), (None,)], "key string")
    found = {r.key: r.tries for r in ing.unanswered(known, responses, ["key"]).collect()}
    assert found == {"cut": 1, "empty": 1, "busy": 2, "new": 0}
