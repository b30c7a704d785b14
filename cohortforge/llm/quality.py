"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own (symbols, capitals, digits, repeated words, length) and of its neighbours; the field
adds weights for good and bad lines following each other. Forward-backward gives each line's probability of
being good, and a document's quality is their mean weighted by length, mapped to a probability.

Only documents are labelled, so the field is fitted twice: first every line has its document's label, then lines of bad
documents that the first field finds good are taken as good, unless it finds all of them good.

Fitting uses at most ``most`` labelled rows, and of these as many as have at most ``most_bytes`` of line features together, which
are gathered on Spark's driver; scoring reads every text whole, in the task that reads its row. Rows: null and empty texts are one empty line. Without labelled rows of both
kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..staging import Workspace
from ..tables import read_table
from .arrow_text import BYTE_BASE, RollingHash, Words, ship_by_value, text_slices
from .labelled import MOST_BYTES, fit_logistic, gather, labelled_sample, sigmoid

MOST_LABELLED = 4000


def line_features(text: pa.LargeStringArray, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the first line of each text (one more than there are texts)."""
    words = Words(text, hasher)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    first = np.concatenate(([0], np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1)))
    end = np.append(start[1:], len(data))
    length = np.maximum(end - start, 0)

    def share(flags: np.ndarray, a: np.ndarray, b: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (sums[b] - sums[a]) / np.maximum(of, 1)

    upper, lower, digit = ((data >= x) & (data <= y) for x, y in ((65, 90), (97, 122), (48, 57)))
    symbol = (data > 32) & (data < 127) & ~(upper | lower | digit | (data == 44) | (data == 46))
    a, b = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n = b - a
    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    own = np.column_stack((
        share(symbol, start, end, length),
        share(upper, start, end, length),
        share(digit, start, end, length),
        share(again, a, b, n),
        share(symbol[words.end - 1], a, b, n),
        np.log1p(n),
        np.log1p(length / np.maximum(n, 1)),
    ))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack((own, before[:, :5], after[:, :5])), length + 1.0, first


@dataclass
class LineField:
    """Weights of the field: ``line`` (the constant last) for a good line, ``follow[i, j]`` for ``j`` after ``i``."""

    line: np.ndarray
    follow: np.ndarray
    slope: float = 1.0
    constant: float = 0.0

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the expected counts of ``i`` followed by ``j`` over all lines."""
        unary = np.exp(np.clip(x @ self.line[:-1] + self.line[-1], -30, 30) / 2)
        unary = np.column_stack((1 / unary, unary))
        follow, count = np.exp(self.follow), np.diff(first)
        forward, backward = unary.copy(), np.ones_like(unary)
        forward /= forward.sum(axis=1, keepdims=True)
        # Texts with most lines first, so those still running at a step are a prefix.
        order = np.argsort(-count, kind="stable")
        starts, count = first[:-1][order], count[order]
        running = np.searchsorted(-count, -np.arange(1, count[0] + 1 if len(count) else 1), side="right")
        for t in range(1, len(running)):
            at = starts[: running[t]] + t
            step = (forward[at - 1] @ follow) * unary[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            at = starts[: running[t]] + t
            step = (unary[at] * backward[at]) @ follow.T
            backward[at - 1] = step / step.sum(axis=1, keepdims=True)
        both = forward * backward
        good = both[:, 1] / both.sum(axis=1)
        later = np.ones(len(x), dtype=bool)
        later[first[:-1]] = False
        at = np.flatnonzero(later)
        joint = forward[at - 1][:, :, None] * follow * (unary[at] * backward[at])[:, None, :]
        return good, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(at) else np.zeros((2, 2))

    def quality(self, x: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(x, first)
        share = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
        return sigmoid(self.slope * share + self.constant)


def _fit_field(x: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 60) -> LineField:
    """Gradient ascent on the likelihood of the lines' labels, from the weights of single lines."""
    field = LineField(fit_logistic(x, good, ridge=0.1), np.zeros((2, 2)))
    later = np.ones(len(x), dtype=bool)
    later[first[:-1]] = False
    at = np.flatnonzero(later)
    seen = np.array([[((good[at - 1] == i) & (good[at] == j)).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)
    with_one = np.column_stack((x, np.ones(len(x))))
    scale = np.maximum((with_one**2).sum(axis=0), 1)
    for _ in range(steps):
        p, pairs = field.marginals(x, first)
        field.line = field.line + (with_one.T @ (good - p) - 0.1 * field.line) / scale
        field.follow = field.follow + (seen - pairs - field.follow) / max(len(at), 1)
    return field


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash(BYTE_BASE)
    for part in text_slices(batches):
        x, length, first = line_features(part.column("text"), hasher)
        rows = np.column_stack((length, x)).astype("<f4")
        lines = pa.array([rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("draw"), part.column("label"), lines], names=["draw", "label", "lines"])


def fit_line_field(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED, most_bytes: int = MOST_BYTES
) -> LineField | None:
    """Fit on the rows of ``docs`` that ``labels`` (``doc_id`` and ``label``) marks good (1) or bad (0)."""
    workspace = Workspace.fresh(docs.sparkSession, "quality")
    sample = labelled_sample(docs, labels, label, most).mapInArrow(_sample_features, "draw long, label int, lines binary")
    rows = gather(workspace.write(sample, "sample"), "lines", most_bytes)
    workspace.remove_made()
    if len({r.label for r in rows}) < 2:
        return None
    lines = [np.frombuffer(r.lines, dtype="<f4") for r in rows]
    count = len(line_features(pa.array([""], pa.large_string()), RollingHash(BYTE_BASE))[0][0]) + 1
    lines = [x.reshape(-1, count).astype(float) for x in lines]
    first = np.concatenate(([0], np.cumsum([len(x) for x in lines])))
    every, label_of = np.concatenate(lines), np.array([r.label for r in rows])
    length, x = every[:, 0], every[:, 1:]
    whole = np.repeat(label_of, np.diff(first))
    field = _fit_field(x, first, whole)
    good, _ = field.marginals(x, first)
    bad_lines = np.add.reduceat((good <= 0.5).astype(int), first[:-1])
    field = _fit_field(x, first, np.where((good > 0.5) & np.repeat(bad_lines > 0, np.diff(first)), 1, whole))
    good, _ = field.marginals(x, first)
    share = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
    field.slope, field.constant = fit_logistic(share[:, None], label_of, ridge=0.01)
    return field


def score_quality(docs: DataFrame, field: LineField | None, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``into``: the probability that the text is good."""
    if field is None:
        return docs.withColumn(into, F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash(BYTE_BASE)
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_col)], names=["text"])
            scores = [field.quality(*line_features(part.column("text"), hasher)) for part in text_slices([texts])]
            at = batch.schema.get_field_index(into)
            yield batch.set_column(at, into, pa.array(np.concatenate(scores) if scores else np.empty(0)))

    rows = docs.withColumn(into, F.lit(None).cast("double"))
    return rows.mapInArrow(run, rows.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality. A fifth of the ids is held out from fitting to measure it on."""
    docs, labels = read_table(spark, source_dir, "documents").select("doc_id", "text"), read_table(spark, source_dir, "labels")
    held_out = held_out_from_quality("doc_id")
    field = fit_line_field(docs, labels.where(~held_out))
    return score_quality(docs, field, into="score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def held_out_from_quality(id_col: str):
    """Whether an id is held out: a fifth of them, by a checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


ship_by_value(__name__)
