"""Each champion's own strength, apart from the team-mates and opponents it played with.

A side's chance to win depends on the difference between both sides' summed
strengths. The likeliest strengths, held near 0 where games say little, are
found by Newton's method: every step is one pass over the games that adds up
slopes per champion and per pair of champions, so only sums over the catalog
leave the tasks, however many games there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions.slots import lineup_from_match
from draftwise.operators.picks import to_picks
from draftwise.operators.stats import outcome_counts
from draftwise.session import ensure_checkpoint_dir

_SIDES = np.repeat([1.0, -1.0], 5)
MAX_STEPS = 100
TOLERANCE = 1e-10


def _slopes(games: DataFrame, known: np.ndarray, strengths: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of all games, its gradient and its negative second derivatives."""
    n = len(known)

    def add_up(batches):
        total = np.zeros(n * n + n + 1)
        for batch in batches:
            at = np.searchsorted(known, np.stack(batch["lineup"].to_numpy()))
            lead = strengths[at] @ _SIDES
            lost = 1 / (1 + np.exp(lead))  # the chance given to the side that lost
            total[-1] -= np.logaddexp(0, -lead).sum()
            total[n * n : -1] += np.bincount(at.ravel(), np.outer(lost, _SIDES).ravel(), n)
            pairs = (at[:, :, None] * n + at[:, None, :]).ravel()
            total[: n * n] += np.bincount(pairs, np.multiply.outer(lost * (1 - lost), np.outer(_SIDES, _SIDES)).ravel(), n * n)
        yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = games.mapInPandas(add_up, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()
    total = sums["value"].to_numpy()
    return total[-1], total[n * n : -1], total[: n * n].reshape(n, n)


def fit_strengths(games: DataFrame) -> dict[int, float]:
    """The strength of every champion in ``games``, match rows of ten different champions each."""
    ensure_checkpoint_dir(games.sparkSession)
    lineups = games.select(lineup_from_match().alias("lineup")).checkpoint()
    known = np.array(sorted(r[0] for r in lineups.select(F.explode("lineup")).distinct().collect()), np.int64)
    strengths, best, step = np.zeros(len(known)), -np.inf, np.zeros(len(known))
    for _ in range(MAX_STEPS if len(known) else 0):
        likelihood, gradient, curvature = _slopes(lineups, known, strengths)
        goal = likelihood - strengths @ strengths / 2
        if goal < best - 1e-9 * abs(best):  # too far: go back half of the way
            step = step / 2
            strengths = strengths - step
            continue
        best, step = goal, np.linalg.solve(curvature + np.eye(len(known)), gradient - strengths)
        strengths = strengths + step
        if np.abs(step).max() < TOLERANCE:
            break
    return dict(zip(known.tolist(), strengths.tolist()))


def adjusted_strength(games: DataFrame, champions: DataFrame) -> DataFrame:
    """Per champion its games, win rate, and ``adjusted_rate``: its side's chance to win if all others had strength 0."""
    found = [(c, float(1 / (1 + np.exp(-s)))) for c, s in fit_strengths(games).items()]
    rates = games.sparkSession.createDataFrame(found, "champion_id int, adjusted_rate double")
    played = outcome_counts(to_picks(games)).join(champions.select("champion_id", "name"), "champion_id")
    return played.join(rates, "champion_id").select(
        "champion_id", "name", F.col("count_total").alias("games"), (F.col("count_win") / F.col("count_total")).alias("rate_win"), "adjusted_rate"
    )
