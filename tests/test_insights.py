"""Champion strengths and cores, seed reach, calibration and renewal of the win model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftwise.functions.slots import SLOT_COLUMNS
from draftwise.operators.search import SearchConfig
from draftwise.operators.strength import adjusted_strength, fit_strengths
from draftwise.plans import archive, models, search
from tests.helpers import assert_same


def _games(spark, strengths, n, seed):
    """Made-up games whose results follow the given strengths."""
    draw, rows = np.random.default_rng(seed), []
    for i in range(n):
        lineup = draw.permutation(len(strengths))[:10]
        lead = strengths[lineup[:5]].sum() - strengths[lineup[5:]].sum()
        won = draw.random() < 1 / (1 + np.exp(-lead))
        rows.append((i, *map(int, lineup if won else np.roll(lineup, 5))))
    return rows, spark.createDataFrame(rows, ["game_id", *SLOT_COLUMNS])


def test_planted_strengths_are_recovered(spark):
    planted = np.linspace(-1.5, 1.5, 16)
    rows, games = _games(spark, planted, 6000, 3)
    found = fit_strengths(games)
    s = np.array([found[c] for c in range(16)])
    assert (np.argsort(s) == np.arange(16)).all() and s.sum() == pytest.approx(0, abs=1e-7)
    slope = -s
    for row in rows:
        at = np.array(row[1:])
        lost = 1 / (1 + np.exp(s[at[:5]].sum() - s[at[5:]].sum()))
        slope[at] += np.repeat([lost, -lost], 5)
    assert np.abs(slope).max() < 1e-6


def test_champions_that_always_win_have_a_rate_below_one(spark):
    _, games = _games(spark, np.zeros(12), 30, 1)
    games = games.where(F.array_contains(F.array(*SLOT_COLUMNS[:5]), 3))
    names = spark.createDataFrame([(i, f"c{i}") for i in range(12)], "champion_id int, name string")
    found = {r["champion_id"]: r for r in adjusted_strength(games, names).collect()}
    assert found[3]["rate_win"] == 1 and 0.5 < found[3]["adjusted_rate"] < 1
    assert adjusted_strength(games.limit(0), names).count() == 0


def test_champion_cores_equal_sql(spark, sf_small):
    assert_same(archive.champion_cores(spark, sf_small), sf_small, archive.CHAMPION_CORES_SQL)
    assert archive.champion_cores(spark, sf_small, min_games=1).where("size = 5").count() > 0


def test_calibration_covers_the_same_examples_twice(spark, sf_small):
    rows = models.calibrate_win_model(spark, sf_small).collect()
    total = {done: sum(r["n_examples"] for r in rows if r["corrected"] == done) for done in (False, True)}
    assert total[False] == total[True] > 0
    curve = models.with_correction(spark.range(101).selectExpr("id / 100 as win_probability"), models.load_calibration(spark, sf_small))
    found = [r["corrected"] for r in curve.orderBy("win_probability").collect()]
    assert found == sorted(found) and 0 <= found[0] <= found[-1] <= 1


def test_refreshed_model_is_compared_on_games_neither_saw(spark, sf_small, monkeypatch):
    fit = models.mdl.fit_team_model
    monkeypatch.setattr(models.mdl, "fit_team_model", lambda train: fit(train, max_iter=3))
    lookup = models.trait_lookup(spark, sf_small)
    total = models.fresh_games(spark, sf_small, lookup).count()
    rows = {r["model"]: r for r in models.refresh_team_model(spark, sf_small).collect()}
    n_test = -(-total // 5)
    assert {(name, r["n_new"], r["n_test"]) for name, r in rows.items()} == {("current", 0, n_test), ("candidate", total - n_test, n_test)}
    best = min(rows.values(), key=lambda r: r["log_loss"])
    assert [r["model"] for r in rows.values() if r["promoted"]] == [best["model"]]


def test_progress_can_be_read_while_a_search_runs(spark, sf_small, scratch_dir):
    ctx = search.SearchContext(spark, sf_small, SearchConfig(size=8, generations=2))
    assert search.progress_so_far(ctx, scratch_dir + "/none").count() == 0
    solutions, _ = search.run_search(ctx, scratch_dir + "/search")
    rows = search.progress_so_far(ctx, scratch_dir + "/search").collect()
    answered = {r[0] for r in solutions.select("request_id").distinct().collect()}
    assert {(r["request_id"], r["generation"]) for r in rows} == {(i, g) for i in answered for g in range(3)}
    assert all(r["n_mature"] == (8 if r["generation"] == 0 else 4) and r["mean_fitness"] <= r["best_fitness"] for r in rows)
