"""Answers to lineup requests, picks for known players, and the check of the model on new games."""

from pyspark.sql import functions as F

from draftwise.plans import catalog, drafts, ingest, models, search, statistics
from draftwise.sources.tables import read_table
from tests.helpers import assert_same, spark_rows


def test_every_request_gets_one_answer(spark, sf_small, scratch_dir, monkeypatch):
    few = search.gs.SearchConfig(size=8, generations=1)
    context = search.SearchContext
    monkeypatch.setattr(search, "SearchContext", lambda spark, data_dir: context(spark, data_dir, few))
    answers = {r.request_id: r for r in search.run_answer_drafts(spark, sf_small, scratch_dir).collect()}
    asked = {r.request_id: r.lineup for r in read_table(spark, sf_small, "drafts").collect()}
    checked = {r.request_id: r for r in drafts.draft_validation(spark, sf_small).collect()}
    assert set(answers) == set(asked) and len(answers) == len(asked)
    for key, row in answers.items():
        assert row.kind == checked[key].kind
        assert (row.reason is None) == (row.lineup is not None) == (row.win_probability is not None)
        if row.lineup:
            assert len(set(row.lineup)) == 10 and 0 not in row.lineup
            assert all(a in (0, b) for a, b in zip(asked[key], row.lineup))
        else:
            assert row.reason == (checked[key].reason or "no_answer")
    shown = spark.createDataFrame([(k, r.lineup) for k, r in answers.items() if r.lineup], "request_id bigint, lineup array<int>")
    scored = models.team_scorer(spark, sf_small)(shown).collect()
    assert {r.kind for r in answers.values() if r.lineup} == {"complete", "last_pick", "search"}
    assert all(abs(r.win_probability - answers[r.request_id].win_probability) < 1e-9 for r in scored)
    bad = spark.read.parquet(f"{scratch_dir}/drafts_quarantine")
    assert {r.request_id: r.reason for r in bad.collect()} == {k: r.reason for k, r in checked.items() if not r.valid}


def test_player_picks_are_the_best_champions_with_points(spark, sf_mid):
    players = {r.request_id: r.summoner_id for r in read_table(spark, sf_mid, "draft_players").collect() if r.summoner_id}
    points = {}
    for table in (ingest.mastery_latest(spark, sf_mid), ingest.parse_mastery_lists(spark, sf_mid)):
        for r in table.collect():
            key = r.summoner_id, r.champion_id
            points[key] = max(points.get(key, 0.0), r.points or 0.0)
    ranked, want = drafts.candidate_ranking(spark, sf_mid, k=10_000).collect(), {}
    for r in sorted(ranked, key=lambda r: (r.request_id, r["rank"])):
        own = points.get((players.get(r.request_id), r.champion_id), 0.0)
        if own > 0:
            first = want.setdefault(r.request_id, [r.role, r.champion_id, own, r.win_probability, 0])
            first[4] += 1
    found = drafts.recommend_player_pick(spark, sf_mid).collect()
    assert found and {r.request_id for r in found} == set(want)
    for r in found:
        role, champion, own, p, count = want[r.request_id]
        assert (r.summoner_id, r.role, r.champion_id, r.points, r.n_candidates) == (players[r.request_id], role, champion, own, count)
        assert abs(r.win_probability - p) < 1e-12


def test_new_games_check_the_model(spark, sf_mid):
    rows = models.backtest_team_model(spark, sf_mid).collect()
    known = {r.champion_id for r in catalog.load_champion_catalog(spark, sf_mid).collect()}
    old = {r.game_id for r in read_table(spark, sf_mid, "matches").collect()}
    new = [r for r in ingest.ingest_matches(spark, sf_mid).collect() if r.game_id not in old and set(r[1:11]) <= known]
    assert sum(r.n_games for r in rows) == len(new) > 0
    assert all(0 <= r.accuracy <= 1 and r.log_loss > 0 for r in rows)


def test_unusable_training_rows_are_set_aside(spark, sf_mid, scratch_dir):
    examples, _ = catalog.run_training_examples(spark, sf_mid, scratch_dir)
    aside = spark.read.parquet(f"{scratch_dir}/matches_quarantine")
    assert aside.count() > 0 and aside.where("reason IS NULL").count() == 0
    assert examples.count() == 2 * (read_table(spark, sf_mid, "matches").count() - aside.count())


def test_statistics_answer_sql(spark, sf_mid):
    assert_same(statistics.sql_statistics(spark, sf_mid), sf_mid, statistics.SQL_STATISTICS_SQL)
    both = "select S.Champion_ID from CHAMPION_STATS s join pick_counts p using (champion_id) where s.count_total != p.count_total"
    assert statistics.sql_statistics(spark, sf_mid, both).count() == 0
    games = statistics.sql_statistics(spark, sf_mid, "select * from matches")
    assert spark_rows(games) == spark_rows(read_table(spark, sf_mid, "matches"))


def test_a_catalog_of_any_size(spark):
    champions = spark.range(1, 25_001).select(
        F.col("id").cast("int").alias("champion_id"), F.lit("x").alias("name"), *[F.lpad(F.bin(F.col("id") % 1024), 10, "0").alias(a) for a in "pqwer"]
    )
    lookup = catalog.cat.TraitLookup(catalog.cat.load_catalog(champions))
    found = spark.createDataFrame([([1, 25_000],), ([3, 0],)], "l array<int>").select(
        F.forall("l", lookup.is_known).alias("known"), F.when(F.forall("l", lookup.is_known), lookup.features(F.col("l"))).alias("x")
    ).collect()
    digits = lambda c: [float(d) for d in f"{c % 1024:010b}"] * 5
    assert [tuple(r) for r in found] == [(True, digits(1) + digits(25_000)), (False, None)]
