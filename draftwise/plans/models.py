"""Model jobs: train and evaluate the win network and the logistic scorer, and
score lineups with the saved network.

A fitted network is published once per input folder under the shared root
(``spark.checkpoint.dir``) together with the game ids of its train and test
parts; later jobs load the newest published version instead of refitting.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators import features as feat
from draftwise.operators import ingest as ing
from draftwise.operators import models as mdl
from draftwise.operators.catalog import TraitLookup
from draftwise.functions.hashing import uniform
from draftwise.functions.slots import SLOT_COLUMNS
from draftwise.operators.drafts import complete_drafts
from draftwise.operators.ordering import global_rank
from draftwise.plans.catalog import trait_lookup, training_examples
from draftwise.session import derived_path
from draftwise.sources.tables import read_table, table_state

TEAM_MODEL = "team_model"
SPLIT_SEED = 1234


def _store(spark: SparkSession, data_dir: str, kind: str) -> str:
    key = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return derived_path(spark, kind, key, table_state(spark, data_dir, "champions", "matches"))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples of the folder tagged with their part (by game, seed 1234)."""
    return feat.train_test_split(training_examples(spark, data_dir), (0.8, 0.2), SPLIT_SEED)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples of the train games, spread over every core: the optimiser sums gradients per partition."""
    lookup = trait_lookup(spark, data_dir)
    used, _ = feat.usable_matches(read_table(spark, data_dir, "matches"), lookup)
    return feat.spread_examples(used.where(feat.split_part(F.col("game_id"), seed=SPLIT_SEED) == "train"), lookup)


def fit_and_publish_team_model(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Fit the network on the train part, save it and the split to a new version folder."""
    root = root or _store(spark, data_dir, TEAM_MODEL)
    examples = split_examples(spark, data_dir)
    model = mdl.fit_team_model(_training_rows(spark, data_dir))
    path = mdl.new_version_path(root, TEAM_MODEL)
    mdl.save_model(model, f"{path}/model")
    examples.select("game_id", "part").distinct().write.mode("errorifexists").parquet(f"{path}/split")
    mdl.publish(spark, root, TEAM_MODEL, path)
    return path


def team_model_path(spark: SparkSession, data_dir: str) -> str:
    """Newest published network of the folder, fitting one first if there is none."""
    root = _store(spark, data_dir, TEAM_MODEL)
    return mdl.published(spark, root, TEAM_MODEL) or fit_and_publish_team_model(spark, data_dir, root)


def load_team_model(spark: SparkSession, data_dir: str) -> tuple[MultilayerPerceptronClassificationModel, str]:
    path = team_model_path(spark, data_dir)
    return MultilayerPerceptronClassificationModel.load(f"{path}/model"), path


def team_scorer(spark: SparkSession, data_dir: str, scale: float = 1.0, out_col: str = "win_probability",
                lookup: TraitLookup | None = None, vectorized: bool = False, spread: bool = True) -> mdl.Scorer:
    """Scorer backed by the folder's published network.

    ``vectorized`` evaluates the same network in Arrow batches with NumPy
    matrix products, for jobs that score many lineups (search, exhaustive
    completion, candidate scoring).
    """
    model, _ = load_team_model(spark, data_dir)
    lookup = lookup or trait_lookup(spark, data_dir)
    if vectorized:
        return mdl.vectorized_lineup_scorer(model, lookup, scale, out_col, spread=spread)
    return mdl.lineup_scorer(model, lookup, scale, out_col)


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, path = load_team_model(spark, data_dir)
    test_games = spark.read.parquet(f"{path}/split").filter(F.col("part") == "test").select("game_id")
    lookup = trait_lookup(spark, data_dir)
    matches = read_table(spark, data_dir, "matches").join(test_games, "game_id", "left_semi")
    test = feat.mirrored_lineups(feat.usable_matches(matches, lookup)[0])
    scored = mdl.vectorized_lineup_scorer(model, lookup, out_col="probability")(test)
    return scored.select(
        "game_id",
        "label",
        "probability",
        F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def train_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the win network and predict every held-out example.

    Columns: game_id, label, probability (of label 1), prediction (1.0 above 0.5).
    """
    return _test_predictions(spark, data_dir)


def run_train_team_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Fit the network and save it to ``model_path`` (fails if it exists), with
    the split's game ids in ``model_path/split``; returns the test predictions."""
    examples = split_examples(spark, data_dir)
    model = mdl.fit_team_model(_training_rows(spark, data_dir))
    mdl.save_model(model, f"{model_path}/model")
    examples.select("game_id", "part").distinct().write.mode("errorifexists").parquet(f"{model_path}/split")
    test = examples.filter(F.col("part") == "test")
    scored = mdl.positive_probability(model, test)
    return scored.select(
        "game_id", "label", F.col("p1").alias("probability"),
        F.when(F.col("p1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def evaluate_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out size and accuracy of the saved network."""
    return _test_predictions(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def fresh_games(spark: SparkSession, data_dir: str, lookup: TraitLookup) -> DataFrame:
    """Fetched games that are not in the match archive, with their ``patch`` and time of ``game_creation``."""
    kept = ing.latest_valid(ing.parse_matches(read_table(spark, data_dir, "match_payloads")))
    games = ing.pivot_matches(kept.withColumn("patch", ing.patch(F.col("game_version"))), "patch", "game_creation")
    fresh = games.join(read_table(spark, data_dir, "matches").select("game_id"), "game_id", "left_anti")
    return feat.usable_matches(fresh, lookup)[0]


def _fit_of(p) -> list:
    """Accuracy and log loss of the probabilities ``p`` of label 1."""
    right = F.when(F.col("label") == 1.0, p).otherwise(1 - p)
    return [
        F.avg(((p > 0.5) == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(right, F.lit(1e-15)))).alias("log_loss"),
    ]


def backtest_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the saved network on newly fetched games, per patch.

    Only games that are not in the match archive count, so the network was
    trained on none of them. Each gives two examples, one from either side.
    """
    lookup = trait_lookup(spark, data_dir)
    examples = feat.mirrored_lineups(fresh_games(spark, data_dir, lookup), "patch")
    scored = team_scorer(spark, data_dir, lookup=lookup, vectorized=True)(examples)
    return scored.groupBy("patch").agg((F.count(F.lit(1)) / 2).cast("bigint").alias("n_games"), *_fit_of(F.col("win_probability")))


def score_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability of every complete draft under the saved network."""
    lookup = trait_lookup(spark, data_dir)
    drafts = complete_drafts(read_table(spark, data_dir, "drafts"), lookup)
    scored = team_scorer(spark, data_dir, lookup=lookup)(drafts)
    return scored.select("request_id", "win_probability")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the logistic scorer, once by defaults and once with overrides, and score held-out games.

    Both fitted models are saved with their parameters under the shared root.
    """
    _, second = load_logistic(spark, data_dir)
    test = split_examples(spark, data_dir).filter(F.col("part") == "test").select("game_id", "label", "features")
    scored = mdl.positive_probability(second, test, probability_col="my_probability")
    return scored.select(
        "game_id",
        "label",
        F.col("p1").alias("my_probability"),
        F.when(F.col("p1") > 0.55, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def load_logistic(spark: SparkSession, data_dir: str) -> tuple[LogisticRegressionModel, LogisticRegressionModel]:
    """Both published fits of the folder, fitting them first if there are none."""
    root = _store(spark, data_dir, "logistic")
    path = mdl.published(spark, root, "logistic")
    if path is None:
        path = mdl.new_version_path(root, "logistic")
        for name, model in zip(("first", "second"), mdl.fit_logistic(_training_rows(spark, data_dir))):
            mdl.save_model(model, f"{path}/{name}")
        mdl.publish(spark, root, "logistic", path)
    return LogisticRegressionModel.load(f"{path}/first"), LogisticRegressionModel.load(f"{path}/second")


# ---------------------------------------------------------------- calibration


def _calibration_half(spark: SparkSession, data_dir: str, first: bool) -> DataFrame:
    """One half of the held-out games' predictions; both examples of a game are in the same half."""
    draw = uniform(SPLIT_SEED, "calibration", F.col("game_id"))
    return _test_predictions(spark, data_dir).where(draw < 0.5 if first else draw >= 0.5)


def load_calibration(spark: SparkSession, data_dir: str) -> IsotonicRegressionModel | None:
    """The correction of the network's probabilities, fitted first if there is none; null without held-out games.

    It never decreases and has the least squared error on half of the held-out games.
    """
    root = _store(spark, data_dir, "calibration")
    path = mdl.published(spark, root, "calibration")
    if path is None:
        rows = _calibration_half(spark, data_dir, True).select("label", "probability")
        if rows.isEmpty():
            return None
        path = mdl.new_version_path(root, "calibration")
        mdl.save_model(IsotonicRegression(featuresCol="probability", labelCol="label").fit(rows), path)
        mdl.publish(spark, root, "calibration", path)
    return IsotonicRegressionModel.load(path)


def with_correction(scored: DataFrame, correction: IsotonicRegressionModel | None, column: str = "win_probability") -> DataFrame:
    """Add ``corrected``: the win probability after the correction."""
    if correction is None:
        return scored.withColumn("corrected", F.col(column))
    model = correction.copy()
    return model.setFeaturesCol(column).setPredictionCol("corrected").transform(scored)


def calibrate_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probabilities against results in ten bins, before and after the correction.

    The correction is saved, so that ``with_correction`` can apply it to any scored lineups.
    """
    correction = load_calibration(spark, data_dir)
    scored = with_correction(_calibration_half(spark, data_dir, False), correction, "probability")
    both = F.array(*[F.struct(F.lit(done).alias("corrected"), F.col(c).alias("p")) for done, c in ((False, "probability"), (True, "corrected"))])
    rows = scored.select("label", F.inline(both))
    return rows.groupBy("corrected", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg("p").alias("mean_probability"),
        F.avg("label").alias("win_share"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("squared_error"),
    )


# ---------------------------------------------------------------- renewal


def refresh_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the network with newly fetched games and promote it if it predicts the newest ones better.

    The newest fifth of the fetched games is held back from both models. The
    new network is saved beside the current one, and the better one is recorded
    as ``promoted_team_model``.
    """
    lookup = trait_lookup(spark, data_dir)
    newest_first = [F.col("game_creation").desc_nulls_last(), F.col("game_id").desc()]
    games = global_rank(fresh_games(spark, data_dir, lookup), newest_first, "_rank")
    total = games.count()
    n_test = -(-total // 5)
    held_back, added = games.where(F.col("_rank") <= n_test), games.where(F.col("_rank") > n_test)

    current, current_path = load_team_model(spark, data_dir)
    key = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    root = derived_path(spark, "refreshed", key, table_state(spark, data_dir, "champions", "matches", "match_payloads"))
    path = mdl.published(spark, root, "candidate")
    if path is None and total:
        columns = ["game_id", *SLOT_COLUMNS]
        archive, _ = feat.usable_matches(read_table(spark, data_dir, "matches"), lookup)
        archive = archive.where(feat.split_part(F.col("game_id"), seed=SPLIT_SEED) == "train")
        model = mdl.fit_team_model(feat.spread_examples(archive.select(columns).union(added.select(columns)), lookup))
        path = mdl.new_version_path(root, "candidate")
        mdl.save_model(model, path)
        mdl.publish(spark, root, "candidate", path)
    found = []
    if total:
        candidate = MultilayerPerceptronClassificationModel.load(path)
        examples = feat.mirrored_lineups(held_back)
        for name, model, place, n_new in (("current", current, current_path, 0), ("candidate", candidate, path, total - n_test)):
            scored = mdl.vectorized_lineup_scorer(model, lookup)(examples)
            found.append((name, place, n_new, n_test, *scored.agg(*_fit_of(F.col("win_probability"))).first()))
        best = min(found, key=lambda row: row[-1])  # the first of equals is the current one
        mdl.publish(spark, root, "promoted_team_model", best[1])
        found = [(name, n_new, n, accuracy, loss, name == best[0]) for name, _, n_new, n, accuracy, loss in found]
    return spark.createDataFrame(found, "model string, n_new bigint, n_test bigint, accuracy double, log_loss double, promoted boolean")
