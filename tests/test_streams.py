"""Streaming jobs: final tables equal the batch results, and restarts and
replayed micro-batches neither lose nor double-count responses."""

import pytest
from pyspark.sql import functions as F

from draftwise.plans import ingest, streams
from draftwise.sources.tables import read_table
from draftwise.streaming import mastery, matches
from draftwise.streaming.sources import landing_stream
from tests.helpers import assert_same, spark_rows

CASES = [
    ("streaming_match_ingest", streams.streaming_match_ingest, streams.STREAMING_MATCH_INGEST_SQL),
    ("streaming_champion_stats", streams.streaming_champion_stats, streams.STREAMING_CHAMPION_STATS_SQL),
    ("streaming_mastery_latest", streams.streaming_mastery_latest, streams.STREAMING_MASTERY_LATEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_restart_over_arriving_files(spark, sf_mid, scratch_dir):
    payloads = read_table(spark, sf_mid, "match_payloads")
    landing = f"{scratch_dir}/landing"
    root = f"{scratch_dir}/state"
    ordered = payloads.withColumn("_late", F.col("fetched_at") > F.lit("2026-05-01").cast("timestamp"))
    # first the later half of the fetches arrives, then the earlier one: arrival order is not fetch order
    ordered.filter("_late").drop("_late").coalesce(1).write.parquet(f"{landing}/part=1")
    stream = lambda: landing_stream(spark, f"{landing}/part=*", payloads.schema)
    matches.run_match_stream(stream(), root)
    first = matches.match_table(spark, root).count()
    assert matches.compact_matches(spark, root) is not None
    ordered.filter("NOT _late").drop("_late").coalesce(1).write.parquet(f"{landing}/part=2")
    matches.run_match_stream(stream(), root, compact_every=1)
    matches.run_match_stream(stream(), root)  # nothing new: no change
    want = spark_rows(ingest.ingest_matches(spark, sf_mid))
    assert spark_rows(matches.match_table(spark, root)) == want
    assert first <= len(want)
    stats = matches.champion_stats(spark, root, read_table(spark, sf_mid, "champions"))
    want_stats = spark_rows(streams.streaming_champion_stats(spark, sf_mid))
    assert spark_rows(stats) == want_stats


def test_replayed_batch_counts_once(spark, sf_mid, scratch_dir):
    payloads = read_table(spark, sf_mid, "match_payloads")
    root = f"{scratch_dir}/state"
    matches.process_batch(payloads, 0, root)
    matches.process_batch(payloads, 0, root)  # the same batch again, as after a failure
    assert spark_rows(matches.match_table(spark, root)) == spark_rows(ingest.ingest_matches(spark, sf_mid))
    stats = matches.champion_stats(spark, root, read_table(spark, sf_mid, "champions"))
    assert spark_rows(stats) == spark_rows(streams.streaming_champion_stats(spark, sf_mid))
    mp = read_table(spark, sf_mid, "mastery_payloads")
    mastery.process_batch(mp, 0, f"{scratch_dir}/mastery")
    mastery.process_batch(mp, 0, f"{scratch_dir}/mastery")
    want = spark_rows(ingest.mastery_latest(spark, sf_mid))
    assert spark_rows(mastery.mastery_table(spark, f"{scratch_dir}/mastery")) == want
    assert mastery.compact_mastery(spark, f"{scratch_dir}/mastery") is not None
    mastery.process_batch(mp.limit(50), 1, f"{scratch_dir}/mastery")  # an older re-delivery changes nothing
    assert spark_rows(mastery.mastery_table(spark, f"{scratch_dir}/mastery")) == want
