"""Files and tables: CSV round trips, snapshots, upserts and SQL views."""

import csv as csv_module
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from draftwise.plans import ingest, statistics
from draftwise.sources import csv, snapshots, views
from tests.helpers import spark_rows


def test_csv_round_trip_keeps_zeros_and_long_ids(spark, scratch_dir):
    rows = [("0000011011", 9007199254740993, "name, with comma"), ("0101010101", 3000000001, "Ünïcode ")]
    df = spark.createDataFrame(rows, "traits string, game_id bigint, name string")
    path = f"{scratch_dir}/csv"
    csv.write_csv(df, path, order_by=["game_id"])
    back = csv.read_csv(spark, path).select("traits", F.col("game_id").cast("bigint"), "name")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(Exception):
        csv.write_csv(df, path)
    ids = csv.read_id_column(spark, path, 1, as_long=True)
    assert sorted(r[0] for r in ids.collect()) == sorted(r[1] for r in rows)


def test_leaderboard_csv_in_rank_order(spark, sf_small, scratch_dir):
    board = statistics.run_champion_leaderboard(spark, sf_small, f"{scratch_dir}/board")
    text = spark.read.option("header", True).csv(f"{scratch_dir}/board")
    parts = sorted(glob.glob(f"{scratch_dir}/board/*.csv"))
    ranks = [int(r["rank"]) for part in parts for r in csv_module.DictReader(open(part, encoding="utf-8"))]
    assert ranks == list(range(1, board.count() + 1)) and text.count() == len(ranks)


def test_snapshot_rerun_replaces_only_its_date(spark, sf_small, scratch_dir):
    root = f"{scratch_dir}/snap"
    ingest.run_ingest_accounts(spark, sf_small, root, "2026-06-01")
    ingest.run_ingest_accounts(spark, sf_small, root, "2026-06-02")
    ingest.run_ingest_accounts(spark, sf_small, root, "2026-06-02")
    snap = snapshots.read_snapshot(spark, root, "account")
    per_day = {str(r[0]): r[1] for r in snap.groupBy("run_date").count().collect()}
    n = ingest.ingest_accounts(spark, sf_small).count()
    assert per_day == {"2026-06-01": n, "2026-06-02": n}
    assert snapshots.snapshot_name(dt.date(2026, 6, 2), "account") == "2026_6_2_account"


def test_match_upsert_rerun_adds_no_duplicates(spark, sf_small, scratch_dir):
    root = f"{scratch_dir}/matches"
    first = ingest.run_ingest_matches(spark, sf_small, root, f"{scratch_dir}/q1")
    second = ingest.run_ingest_matches(spark, sf_small, root, f"{scratch_dir}/q2")
    assert spark_rows(first.drop("fetched_at")) == spark_rows(second.drop("fetched_at"))
    ingested = {r[0] for r in ingest.ingest_matches(spark, sf_small).select("game_id").collect()}
    archive = spark.read.parquet(f"{sf_small}/matches.parquet")
    archive_games = {r[0] for r in archive.select("game_id").distinct().collect()}
    table = second.collect()
    assert {r["game_id"] for r in table} == ingested | archive_games
    from collections import Counter
    counts = Counter(r["game_id"] for r in table)
    assert all(counts[g] == 1 for g in ingested)


def test_sql_views(spark, sf_small):
    views.register_views(spark, sf_small)
    got = spark.sql("SELECT count(*) FROM picks").collect()[0][0]
    assert got == 10 * spark.read.parquet(f"{sf_small}/matches.parquet").count()
    top = spark.sql("SELECT champion_id FROM champion_stats ORDER BY rate_win DESC, champion_id LIMIT 1").collect()
    assert top[0][0] == statistics.champion_leaderboard(spark, sf_small).filter("rank = 1").collect()[0]["champion_id"]
    drafts = views.drafts_from_rows(spark, [(1, [1, 2, 3, 4, 0, 6, 7, 8, 9, 10])])
    assert drafts.count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_plans_stay_in_the_jvm_and_prune_columns(spark, sf_mid):
    for job in (statistics.champion_leaderboard, statistics.lane_matchups, statistics.duo_synergy):
        plan = _plan(job(spark, sf_mid))
        assert "EvalPython" not in plan
    side = statistics.side_lineups(spark, sf_mid)
    scan = _plan(side)
    assert "fail_top" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_conform_casts_and_drops(spark):
    from draftwise.functions.conform import conform

    df = spark.createDataFrame([("1", "2.5", "x"), ("a", None, "y")], "id string, win string, junk string")
    out = conform(df, {"pid": ("id", "int"), "win": ("win", "double")})
    assert out.columns == ["pid", "win"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, 2.5), (None, None)], key=repr)
