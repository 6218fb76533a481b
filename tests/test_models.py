"""Model jobs on the smallest tables: the fitted network is checked against a
NumPy forward pass of its own weights, and the recommendation and exhaustive
completion against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import functions as F

from draftwise.plans import catalog, drafts, models


def forward(model, features: np.ndarray) -> np.ndarray:
    """P(label 1) from the network weights: sigmoid hidden layers, softmax output."""
    layers = list(model.getLayers())
    w = model.weights.toArray()
    x = features
    off = 0
    for k in range(len(layers) - 1):
        n_in, n_out = layers[k], layers[k + 1]
        mat = w[off : off + n_in * n_out].reshape(n_in, n_out)
        off += n_in * n_out
        bias = w[off : off + n_out]
        off += n_out
        x = x @ mat + bias
        if k < len(layers) - 2:
            x = 1.0 / (1.0 + np.exp(-x))
    x = x - x.max(axis=1, keepdims=True)
    e = np.exp(x)
    return (e / e.sum(axis=1, keepdims=True))[:, 1]


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    model, path = models.load_team_model(spark, sf_small)
    lookup = catalog.trait_lookup(spark, sf_small)
    digits = {cid: np.array([float(c) for c in lookup._digits[cid]]) for cid in lookup.ids}
    return model, path, lookup, digits


def lineup_features(digits, lineup):
    return np.concatenate([digits[c] for c in lineup])


def test_evaluate_reports_held_out_accuracy(spark, sf_small, fitted):
    row = models.evaluate_team_model(spark, sf_small).collect()[0]
    split = spark.read.parquet(f"{fitted[1]}/split")
    assert row["n_test"] == models.training_examples(spark, sf_small).join(
        split.filter("part = 'test'"), "game_id", "left_semi").count()
    assert 0.0 <= row["accuracy"] <= 1.0


def test_saving_to_existing_path_fails(spark, fitted):
    model = fitted[0]
    with pytest.raises(Exception):
        model.save(f"{fitted[1]}/model")


def test_model_reloads_with_same_weights(fitted):
    again = MultilayerPerceptronClassificationModel.load(f"{fitted[1]}/model")
    assert np.allclose(again.weights.toArray(), fitted[0].weights.toArray())


def test_score_lineups_matches_forward_pass(spark, sf_small, fitted):
    model, _, _, digits = fitted
    got = {r["request_id"]: r["win_probability"] for r in models.score_lineups(spark, sf_small).collect()}
    d = spark.read.parquet(f"{sf_small}/drafts.parquet").collect()
    want = {}
    for r in d:
        lu = r["lineup"]
        if lu is not None and len(lu) == 10 and all(x is not None and x in digits for x in lu):
            want[r["request_id"]] = float(forward(model, lineup_features(digits, lu)[None, :])[0])
    assert set(got) == set(want) and len(want) > 0
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def _pools(spark, sf_small, lookup):
    return drafts.pool_lookup(spark, sf_small, lookup).by_role


def test_recommend_last_pick_brute_force(spark, sf_small, fitted):
    model, _, lookup, digits = fitted
    pools = _pools(spark, sf_small, lookup)
    roles = ["top", "jug", "mid", "bot", "sup"]
    got = {r["request_id"]: (r["role"], r["champion_id"], r["win_probability"])
           for r in drafts.recommend_last_pick(spark, sf_small).collect()}
    want = {}
    for r in spark.read.parquet(f"{sf_small}/drafts.parquet").collect():
        lu = r["lineup"]
        if lu is None or len(lu) != 10 or any(x is None for x in lu) or lu.count(0) != 1 or lu.index(0) > 4:
            continue
        if any(x != 0 and x not in digits for x in lu):
            continue
        slot = lu.index(0)
        cands = [c for c in pools[roles[slot]] if c not in lu]
        if not cands:
            continue
        feats = np.stack([lineup_features(digits, lu[:slot] + [c] + lu[slot + 1 :]) for c in cands])
        probs = forward(model, feats)
        best = max(range(len(cands)), key=lambda i: (probs[i], -cands[i]))
        near = {c for c, p in zip(cands, probs) if probs[best] - p < 1e-12}
        want[r["request_id"]] = (roles[slot], near, float(probs[best]))
    assert set(got) == set(want) and len(want) > 0
    for k, (role, cid, p) in want.items():
        assert got[k][0] == role and abs(got[k][2] - p) < 1e-9
        assert got[k][1] in cid


def test_best_completion_brute_force(spark, sf_small, fitted):
    model, _, lookup, digits = fitted
    pools = _pools(spark, sf_small, lookup)
    roles = ["top", "jug", "mid", "bot", "sup"]
    got = {r["request_id"]: (list(r["lineup"]), r["win_probability"], r["n_completions"])
           for r in drafts.best_completion_exhaustive(spark, sf_small).collect()}
    want = {}
    for r in spark.read.parquet(f"{sf_small}/drafts.parquet").collect():
        lu = r["lineup"]
        if lu is None or len(lu) != 10 or any(x is None for x in lu) or 0 not in lu:
            continue
        fixed = [x for x in lu if x != 0]
        if any(x not in digits for x in fixed) or len(set(fixed)) != len(fixed):
            continue
        open_slots = [i for i, x in enumerate(lu) if x == 0]
        if len(open_slots) > 2:
            continue
        comps = []
        for choice in itertools.product(*[pools[roles[s % 5]] for s in open_slots]):
            full = list(lu)
            for s, c in zip(open_slots, choice):
                full[s] = c
            if len(set(full)) == 10:
                comps.append(full)
        if not comps:
            continue
        probs = forward(model, np.stack([lineup_features(digits, c) for c in comps]))
        best = max(range(len(comps)), key=lambda i: (probs[i], [-x for x in comps[i]]))
        near = [c for c, p in zip(comps, probs) if probs[best] - p < 1e-12]
        want[r["request_id"]] = (near, float(probs[best]), len(comps))
    assert set(got) == set(want) and len(want) > 0
    for k, (lu, p, n) in want.items():
        assert got[k][2] == n and got[k][0] in lu
        assert abs(got[k][1] - p) < 1e-9


def test_train_logistic(spark, sf_small):
    out = models.train_logistic(spark, sf_small)
    rows = out.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["my_probability"] <= 1.0
        assert r["prediction"] == (1.0 if r["my_probability"] > 0.55 else 0.0)
    first, second = models.load_logistic(spark, sf_small)
    assert first.getMaxIter() == 10 and first.getRegParam() == 0.01
    assert second.getMaxIter() == 30 and second.getRegParam() == 0.1 and second.getThreshold() == 0.55


def test_held_out_accuracy_law(spark, sf_mid):
    row = models.evaluate_team_model(spark, sf_mid).collect()[0]
    assert row["n_test"] >= 1000
    assert row["accuracy"] >= 0.60
    logistic = models.train_logistic(spark, sf_mid)
    acc = logistic.selectExpr("avg(cast(prediction = label as double))").collect()[0][0]
    assert logistic.count() >= 1000 and acc >= 0.60


def test_candidate_ranking_agrees_with_recommendation(spark, sf_small):
    ranked = drafts.candidate_ranking(spark, sf_small).collect()
    best = {r["request_id"]: (r["champion_id"], r["win_probability"]) for r in drafts.recommend_last_pick(spark, sf_small).collect()}
    firsts = {r["request_id"]: (r["champion_id"], r["win_probability"]) for r in ranked if r["rank"] == 1}
    assert firsts == best
    per = {}
    for r in ranked:
        per.setdefault(r["request_id"], []).append((r["rank"], r["win_probability"]))
    for rows in per.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_the_network_is_fitted_in_few_passes(spark):
    flags = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: (F.xxhash64("id", i) % 2 == 0).cast("double"))
    rows = spark.range(6000, numPartitions=4).select(flags.alias("features"))
    own, other = (F.aggregate(F.slice("features", start, 20), F.lit(0.0), lambda a, b: a + b) for start in (1, 251))
    rows = rows.cache().select((own > other).cast("double").alias("label"), "features").cache()
    spark.sparkContext.setJobGroup("fit", "")
    try:
        model = models.mdl.fit_team_model(rows)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) < 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    scored = models.mdl.positive_probability(model, rows)
    assert scored.agg(F.avg(((F.col("p1") > 0.5) == (F.col("label") == 1)).cast("double"))).first()[0] > 0.85


def test_examples_come_as_bits_too(spark, sf_small):
    rows = models._training_rows(spark, sf_small).limit(200).collect()
    assert rows and all(r["flags"] == np.packbits(np.array(r["features"], np.uint8)).tobytes() for r in rows)


def test_large_inputs_are_fitted_in_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(models.feat, "TASK_ROWS", 20)
    rows = models._training_rows(spark, sf_small)
    assert rows.select("label").rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
