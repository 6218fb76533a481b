"""Linear hinge-loss models on bounded samples, and the choice of those samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out():
    """Column: rows kept from every fit, a quarter of all by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def labelled_sample(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """At most ``most`` rows with a label, and how many rows there are of each label in all.

    They are drawn by a hash of ``doc_id`` with like numbers for each label.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = dict(map(tuple, rows.groupBy(label).count().orderBy(F.desc("count")).limit(most).collect()))
    if not counts:
        return rows.limit(0), counts
    shares = F.create_map(*(F.lit(x) for name, count in counts.items() for x in (name, most / len(counts) / count)))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    place = draw / shares[F.col(label)]  # evenly spread for every label, so that a cut falls on all alike
    return rows.where(place < 1).orderBy(place, "doc_id").limit(most), counts


def fit_hinge(rows: np.ndarray, signs: np.ndarray, cost: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent; the last is the bias."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    return _descend(rows, [slice(None)] * len(rows), rows.shape[1], signs, cost, rounds)


def fit_sparse_hinge(
    rows: list[np.ndarray], columns: list[np.ndarray], width: int, signs: np.ndarray, cost: float = 1.0, rounds: int = 30
) -> np.ndarray:
    """The same for rows of ``width`` columns, given as their values other than 0 and the columns of these."""
    rows = [np.append(r, 1).astype(np.float32) for r in rows]
    return _descend(rows, [np.append(c, width) for c in columns], width + 1, signs, cost, rounds)


def _descend(rows, columns, width: int, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    squares = np.array([r @ r for r in rows])
    weights, duals = np.zeros(width, np.float32), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * float(rows[i] @ weights[columns[i]]) - 1
            new = min(max(duals[i] - slope / squares[i], 0.0), cost)
            if new != duals[i]:
                weights[columns[i]] += np.float32((new - duals[i]) * signs[i]) * rows[i]
                moved = max(moved, abs(new - duals[i]))
                duals[i] = new
        if moved < 1e-3:
            break
    return weights


def margins(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(scores: np.ndarray, positive: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by regularised logistic regression."""
    n, p = (~positive).sum(), positive.sum()
    goal = np.where(positive, (p + 1) / (p + 2), 1 / (n + 2))
    x, at = np.stack([scores, np.ones(len(scores))], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        guess = sigmoid(x @ at)
        slope = x.T @ (guess - goal) + 1e-3 * (at - [1.0, 0.0])
        bend = (x * (guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at - step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return float(at[0]), float(at[1])
