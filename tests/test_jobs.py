"""Writing jobs and small API pieces: each writer's output equals its query,
and unpivoted picks pivot back to the match rows."""

from pyspark.sql import functions as F

from draftwise.functions.conform import distinct_keys
from draftwise.operators.picks import from_picks, to_picks
from draftwise.operators.rosters import union_shards
from draftwise.plans import catalog, drafts, ingest, models
from draftwise.sources import csv
from draftwise.streaming import matches as stream_matches
from tests.helpers import spark_rows


def test_picks_pivot_back_to_matches(spark, data_root):
    m = spark.read.parquet(f"{data_root}/odd/matches.parquet")
    with_id = m.withColumn("row_id", F.monotonically_increasing_id())
    picks = to_picks(with_id, keep=("game_id", "row_id"))
    assert picks.count() == 10 * m.count()
    back = from_picks(picks).drop("row_id")
    assert spark_rows(back) == spark_rows(m)


def test_train_to_a_given_path(spark, sf_small, scratch_dir):
    preds = models.run_train_team_model(spark, sf_small, f"{scratch_dir}/model")
    rows = preds.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    split = spark.read.parquet(f"{scratch_dir}/model/split")
    assert split.groupBy("game_id").count().filter("count > 1").count() == 0
    assert {r[0] for r in split.select("part").distinct().collect()} <= {"train", "test"}


def test_small_helpers(spark, sf_small, scratch_dir):
    stats = spark.read.parquet(f"{sf_small}/participant_stats.parquet")
    shards = union_shards(stats.filter("shard = 1"), stats.filter("shard = 2"))
    assert shards.count() == stats.count()
    assert distinct_keys(stats, "shard").count() == 2
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    csv.write_csv(df, f"{scratch_dir}/csv")
    inferred = csv.read_csv_inferred(spark, f"{scratch_dir}/csv/*.csv")
    assert dict(inferred.dtypes)["id"] == "int"
    root = f"{scratch_dir}/stream"
    stream_matches.process_batch(spark.read.parquet(f"{sf_small}/match_payloads.parquet"), 0, root)
    q = stream_matches.quarantine_table(spark, root, "game_id bigint, fetched_at timestamp, status int, body string, reason string")
    assert q.count() == ingest.ing.ingest_matches(spark.read.parquet(f"{sf_small}/match_payloads.parquet"))[1].count()


def test_command_line_runs_a_job(spark, sf_small, scratch_dir):
    from draftwise.__main__ import main
    from draftwise.jobs import available

    assert "champion_leaderboard" in available() and "search_lineups" in available()
    assert main(["match_totals", sf_small, f"{scratch_dir}/totals"]) == 0
    row = spark.read.parquet(f"{scratch_dir}/totals").collect()[0]
    assert row["n_picks"] == 10 * row["n_matches"]
