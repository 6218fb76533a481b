"""Import of CSV exports into the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.slots import SLOT_COLUMNS
from draftwise.operators.rosters import union_shards
from draftwise.sources.buckets import write_bucketed
from draftwise.sources.csv import read_typed_csv
from draftwise.sources.tables import table_path

# Target column, its name in the files and its type.
MATCHES = {"game_id": ("gameId", "bigint"), **{c: (c, "int") for c in SLOT_COLUMNS}}
CHAMPIONS = {"champion_id": ("id", "int"), "name": ("name", "string"), **{c: (c, "string") for c in "pqwer"}}
PARTICIPANTS = {
    "id": ("id", "bigint"), "matchid": ("matchid", "bigint"), "player": ("player", "int"), "championid": ("championid", "double"),
    "ss1": ("ss1", "int"), "ss2": ("ss2", "int"), "role": ("role", "string"), "position": ("position", "string"),
}
OUTCOMES = {c: (c, "bigint" if c == "id" else "int") for c in ("id", "win", "kills", "deaths")}


def run_import_csv(spark: SparkSession, files: dict[str, list[str]], out_dir: str) -> DataFrame:
    """Import exported CSV files as tables under ``out_dir``, which can then be any job's data folder.

    ``files`` gives the paths of ``matches``, ``champions``, ``participants``
    and ``participant_stats``; the last has one path per shard, in order. The two
    fact tables are written in buckets of the participant's id, so that jobs
    join them in place. Damaged lines of all files go to ``out_dir/quarantine``
    with their file and a reason. Returns the imported matches.
    """
    sound, damaged = {}, []
    for name, columns in (("matches", MATCHES), ("champions", CHAMPIONS), ("participants", PARTICIPANTS)):
        rows, bad = read_typed_csv(spark, files[name], columns)
        sound[name] = rows.drop("source_file")
        damaged.append(bad)
    shards = []
    for shard, path in enumerate(files["participant_stats"], 1):
        rows, bad = read_typed_csv(spark, [path], OUTCOMES)
        shards.append(rows.drop("source_file").withColumn("shard", F.lit(shard)))
        damaged.append(bad)
    for name in ("matches", "champions"):
        sound[name].write.mode("errorifexists").parquet(table_path(out_dir, name))
    write_bucketed(sound["participants"], table_path(out_dir, "participants"), "id")
    write_bucketed(union_shards(*shards), table_path(out_dir, "participant_stats"), "id")
    reduce(DataFrame.union, damaged).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(table_path(out_dir, "matches"))
