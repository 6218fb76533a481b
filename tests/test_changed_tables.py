"""Tables stored as folders of parts, and results kept for later runs when tables change."""

from draftwise.plans import ingest, statistics, streams
from draftwise.plans import search as search_plans
from draftwise.sources.tables import table_state
from tests.helpers import duck


def _copy(spark, source, target, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_streams_read_tables_of_many_parts(spark, sf_small, scratch_dir):
    _copy(spark, sf_small, scratch_dir, "match_payloads", "mastery_payloads", "champions")
    batch = ingest.ingest_matches(spark, scratch_dir)
    stream = streams.streaming_match_ingest(spark, scratch_dir)
    assert stream.count() == batch.count() > 0
    assert stream.select(*batch.columns).exceptAll(batch).isEmpty()
    assert streams.streaming_mastery_latest(spark, scratch_dir).count() > 0


def test_kept_results_are_tied_to_the_tables(spark, sf_small, scratch_dir):
    names = ("champions", "drafts", "matches")
    _copy(spark, sf_small, scratch_dir, *names)
    before = table_state(spark, scratch_dir, *names)
    assert table_state(spark, scratch_dir, *names) == before
    spark.read.parquet(f"{sf_small}/drafts.parquet").limit(3).write.mode("append").parquet(f"{scratch_dir}/drafts.parquet")
    assert table_state(spark, scratch_dir, *names) != before
    assert table_state(spark, scratch_dir, "champions") != table_state(spark, scratch_dir, "matches")


def test_search_store_follows_the_drafts(spark, sf_small, scratch_dir):
    class Context:
        def __init__(self):
            self.spark, self.data_dir, self.config = spark, scratch_dir, None

    _copy(spark, sf_small, scratch_dir, "champions", "drafts", "matches")
    before = search_plans._store(Context())
    assert search_plans._store(Context()) == before
    spark.read.parquet(f"{sf_small}/drafts.parquet").write.mode("append").parquet(f"{scratch_dir}/drafts.parquet")
    assert search_plans._store(Context()) != before


def test_duo_synergy_lift(spark, sf_small):
    rows = statistics.duo_synergy_lift(spark, sf_small).collect()
    pairs = duck(sf_small).execute(statistics.DUO_SYNERGY_SQL).fetchall()
    assert sorted((r[0], r[1], r[2], r[3]) for r in rows) == sorted(p[:4] for p in pairs)
    sides = [
        (set(s[k : k + 5]) - {None}, k == 0)
        for s in duck(sf_small).execute("SELECT * EXCLUDE (game_id) FROM matches").fetchall()
        for k in (0, 5)
    ]
    rate = lambda c: sum(won for side, won in sides if c in side) / sum(c in side for side, _ in sides)
    for r in sorted(rows)[:40]:
        a, b = rate(r["champion_a"]), rate(r["champion_b"])
        if a * b + (1 - a) * (1 - b):
            assert abs(r["expected_rate"] - a * b / (a * b + (1 - a) * (1 - b))) < 1e-9
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    lifts = [-1.0 if r["lift"] is None else r["lift"] for r in ranked]
    assert lifts == sorted(lifts, reverse=True)
