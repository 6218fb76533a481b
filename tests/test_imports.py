"""CSV import, tables in buckets and snapshots in the catalog, on made-up files."""

import os

import pytest
from pyspark.sql import functions as F

from draftwise.operators.rosters import participant_outcomes
from draftwise.plans import archive
from draftwise.plans.imports import MATCHES, run_import_csv
from draftwise.sources import snapshots
from draftwise.sources.buckets import read_bucketed
from draftwise.sources.csv import read_typed_csv
from draftwise.sources.tables import table_path

COLUMNS = {"id": ("Id", "bigint"), "name": ("Name", "string"), "rate": ("rate", "double")}


@pytest.fixture()
def read(spark, scratch_dir):
    def read(*files):
        for i, data in enumerate(files):
            with open(f"{scratch_dir}/{i}.csv", "wb") as out:
                out.write(data.encode())
        sound, damaged = read_typed_csv(spark, [scratch_dir], COLUMNS)
        rows = [tuple(r)[:-1] for r in sound.collect()]
        return sorted(rows, key=str), {r["line"]: r["reason"] for r in damaged.collect()}

    return read


def test_columns_are_found_by_name_in_each_file(read):
    sound, damaged = read('﻿ID,name,Rate\r\n1,"a, b",0.5\r\n2,,\r\n', 'x,RATE,NAME,id\n,1e3,"say ""hi"" or \\"ho\\"",9007199254740993,\n7,2, 007 ,3\n')
    assert sound == [(1, "a, b", 0.5), (2, None, None), (3, " 007 ", 2.0), (9007199254740993, 'say "hi" or "ho"', 1000.0)]
    assert damaged == {}


def test_damaged_lines_are_set_aside_with_a_reason(read):
    sound, damaged = read("id,name,rate\n1,a\n2,a,1,,\n3,a,1,x\nx,a,1\n1.5,a,1\n4,a,y\n5,\"a,1\n6,a,1\n", "1,a,2\n")
    assert sound == [(6, "a", 1.0)]
    assert damaged == {
        "1,a": "2_fields_instead_of_3", "2,a,1,,": "5_fields_instead_of_3", "3,a,1,x": "4_fields_instead_of_3", "x,a,1": "bad_value:id",
        "1.5,a,1": "bad_value:id", "4,a,y": "bad_value:rate", '5,"a,1': "bad_quotes", "1,a,2": "no_header",
    }


def test_long_quoted_fields(read):
    sound, _ = read('id,name,rate\n1,"' + '""x' * 50_000 + '",\n')
    assert sound == [(1, '"x' * 50_000, None)]


def test_lines_of_one_file_stay_spread(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as out:
        out.write("id,name,rate\n" + "".join(f"{i},a,1\n" for i in range(5_000)))
    changed = {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        sound, _ = read_typed_csv(spark, [f"{scratch_dir}/a.csv"], COLUMNS)
        tasks = sound.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(n for _, n in tasks) == 5_000 and max(n for _, n in tasks) < 2_000


def test_imported_tables_serve_jobs_and_join_in_place(spark, sf_small, scratch_dir):
    files = {}
    for name in ("champions", "participants"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet").withColumnRenamed("champion_id", "id")
        table.write.csv(f"{scratch_dir}/{name}", header=True, ignoreTrailingWhiteSpace=False)
        files[name] = [f"{scratch_dir}/{name}"]
    stats = spark.read.parquet(f"{sf_small}/participant_stats.parquet")
    files["participant_stats"] = [f"{scratch_dir}/stats{shard}" for shard in (1, 2)]
    for shard, path in enumerate(files["participant_stats"], 1):
        stats.where(f"shard = {shard}").drop("shard").write.csv(path, header=True)
    os.mkdir(f"{scratch_dir}/matches")
    with open(f"{scratch_dir}/matches/a.csv", "w") as out:
        out.write(",".join(source for source, _ in MATCHES.values()) + "\n" + ",".join("12345678901") + "\n1,2\n")
    files["matches"] = [f"{scratch_dir}/matches"]
    out = f"{scratch_dir}/tables"
    assert run_import_csv(spark, files, out).count() == 1
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    same = lambda name: spark.read.parquet(f"{out}/{name}.parquet").exceptAll(spark.read.parquet(f"{sf_small}/{name}.parquet").selectExpr(*spark.read.parquet(f"{out}/{name}.parquet").columns))
    assert all(same(name).isEmpty() for name in ("champions", "participants", "participant_stats"))
    assert archive.roster_win_rates(spark, out).exceptAll(archive.roster_win_rates(spark, sf_small)).isEmpty()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        facts = [read_bucketed(spark, table_path(out, name)) for name in ("participants", "participant_stats")]
        plan = participant_outcomes(*facts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_plain_select_shows_one_attempt_of_each_date(spark, scratch_dir):
    for n, date in ((3, "2026-06-01"), (5, "2026-06-02"), (4, "2026-06-01")):
        snapshots.write_snapshot(spark.range(n), scratch_dir, "account", date)
    name = snapshots.snapshot_table(scratch_dir, "account")
    found = spark.sql(f"SELECT CAST(run_date AS string), count(*) FROM {name} GROUP BY 1").collect()
    assert dict(map(tuple, found)) == {"2026-06-01": 4, "2026-06-02": 5}
    spark.sql(f"DROP TABLE {name}")  # as in a session whose catalog does not know it yet; the files stay
    assert snapshots.open_snapshots(spark, scratch_dir, "account").count() == 9
