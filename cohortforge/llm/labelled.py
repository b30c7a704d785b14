"""Bounded samples of labelled documents to fit classifiers on, and logistic regression."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .arrow_text import ship_by_value

MOST_BYTES = 32 << 20
"""Features of labelled rows that are gathered on Spark's driver to fit on."""


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``draw``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled rows of ``docs``, drawn by a hash of the id.

    The drawn labels are a bounded table, so they are broadcast and the texts are read without a shuffle.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    drawn = known.select(F.xxhash64(id_col).alias("__draw"), F.col(id_col).alias("__id"), F.col(label).cast("int").alias("__label")).orderBy("__draw", "__id").limit(most)
    joined = docs.join(F.broadcast(drawn), F.col(id_col) == F.col("__id"))
    return joined.select(F.col("__draw").alias("draw"), F.col(text_col).alias("text"), F.col("__label").alias("label"))


def gather(stored: DataFrame, column: str, most_bytes: int = MOST_BYTES) -> list[Row]:
    """The rows of a stored sample in the order they were drawn, but for those whose binary ``column`` no longer fits into
    ``most_bytes`` together with the ones before."""
    total, fits = 0, []
    for row in sorted(stored.groupBy("draw").agg(F.sum(F.octet_length(column)).alias("size")).collect()):
        if total + row.size <= most_bytes:
            total += row.size
            fits.append(row.draw)
    return sorted(stored.where(F.col("draw").isin(fits)).collect(), key=lambda r: (r.draw, r.label, r[column]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, penalty: np.ndarray | None = None, steps: int = 25) -> np.ndarray:
    """Weights, the constant last, by Newton's method. ``penalty`` is a matrix ``P`` that adds ``w' P w`` to the loss."""
    x = np.column_stack((x, np.ones(len(x))))
    extra = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6))
    if penalty is not None:
        extra[:-1, :-1] += penalty
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + extra, x.T @ (y - p) - extra @ w)
        w += change * min(1, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return w


def fit_sparse_logistic(
    where: np.ndarray, which: np.ndarray, y: np.ndarray, ridge: np.ndarray, penalty: Callable[[np.ndarray], np.ndarray], steps: int = 25
) -> np.ndarray:
    """As :func:`fit_logistic` where row ``where[k]`` has feature ``which[k]`` and no others, every feature
    has a ``ridge`` of its own, and ``penalty(w)`` is ``P w``.

    Newton steps are solved by conjugate gradients, so nothing grows with the square of the number of features.
    """
    scores = lambda w: np.bincount(where, w[which], minlength=len(y)) + w[-1]
    sums = lambda r: np.append(np.bincount(which, r[where], minlength=len(ridge)), r.sum())
    held_back = lambda w: np.append(ridge * w[:-1] + penalty(w[:-1]), 1e-6 * w[-1])
    w = np.zeros(len(ridge) + 1)
    for _ in range(steps):
        p = sigmoid(scores(w))
        curve = p * (1 - p)
        scale = sums(curve) + np.append(ridge, 1e-6)
        gap = sums(y - p) - held_back(w)
        change, near = np.zeros_like(w), gap / scale
        ahead, size = near, gap @ near
        # Near enough for the next step to start from.
        enough = 1e-4 * size
        for _ in range(200):
            if size <= enough:
                break
            bent = sums(curve * scores(ahead)) + held_back(ahead)
            step = size / (ahead @ bent)
            change, gap = change + step * ahead, gap - step * bent
            near = gap / scale
            size, before = gap @ near, size
            ahead = near + size / before * ahead
        w += change * min(1, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-3:
            break
    return w


ship_by_value(__name__)
