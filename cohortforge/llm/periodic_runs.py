"""Finding words that repeat at a fixed distance, as in looping model output, menus and templates, and cutting the repeats.

A text is compared with itself: a word and an equal word ``q`` places before it lie on the diagonal of lag ``q``. Neighbouring
matches on a diagonal add up, and where they end after at least ``q`` words, the stretch from the first of the earlier words to
the last of the later ones is a *run* of period ``q``. Only diagonals that have matches are ever looked at:

* Short lags match word by word.
* A diagonal of lag ``q`` that yields a run has ``q`` matches in a row. For lags from ``L`` to ``2 * L`` it is enough to look
  up the earlier occurrences of every ``L / 2``-th stretch of ``L / 2`` words, and to extend the matches found from there on both
  sides by comparing hashes of ever shorter stretches. So a text of ``n`` words takes ``n log n`` steps, even if
  it is one word over and over.

A stretch with several periods is one run, with the smallest. Everything happens inside the task that reads the text.

Rows: null and empty texts have no run; their collapsed text is empty. Repeated rows and null ids are treated like others. Other columns
pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_text import BYTE_BASE, WORD_BASE, RollingHash, Words, ship_by_value, text_slices

LEAST_WORDS = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Stretches:
    """Words of a slice of texts, of which any two stretches can be compared at once."""

    def __init__(self, words: np.ndarray, hasher: RollingHash):
        hasher.spans(words, np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.n, self.down = len(words), hasher.down
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * hasher.up[: len(words)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, are equal from ``a`` and ``b`` on, or before them."""
        done = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            at = np.flatnonzero(done + step <= most)
            shift = -done[at] - step if backward else done[at]
            same = self.hashes(a[at] + shift, step) == self.hashes(b[at] + shift, step)
            done[at[same]] += step
        return done


def _short_lags(words: np.ndarray, text: np.ndarray, lags: range, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """First word, end and lag of the runs with a lag in ``lags``."""
    for lag in lags:
        at = np.flatnonzero((words[lag:] == words[:-lag]) & (text[lag:] == text[:-lag])) + lag
        if len(at):
            cut = np.flatnonzero(np.diff(at) > 1)
            low, high = at[np.concatenate(([0], cut + 1))], at[np.concatenate((cut, [len(at) - 1]))] + 1
            full = high - low >= max(least - lag, lag)
            yield low[full] - lag, high[full], lag


def _long_lags(stretches: _Stretches, first: np.ndarray, text: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same for lags from ``shortest`` to twice that."""
    piece = shortest // 2
    every = np.flatnonzero(np.arange(stretches.n) + piece <= first[text + 1])
    if not len(every):
        return
    key = stretches.hashes(every, piece) ^ (text[every].astype(np.uint64) * WORD_BASE)
    order = np.argsort(key, kind="stable")
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    group = np.cumsum(new) - 1
    repeated = (np.bincount(group) > 1)[group]
    at, group = every[order][repeated], group[repeated]
    # One number for group and place, so that a range of places in a group is a range of numbers.
    width = stretches.n + 2 * shortest
    number = group * width + at + 2 * shortest
    looked_up = np.flatnonzero(at % piece == 0)
    low = np.searchsorted(number, number[looked_up] - 2 * shortest, "right")
    high = np.searchsorted(number, number[looked_up] - shortest, "right")
    n = high - low
    later = np.repeat(at[looked_up], n)
    earlier = at[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    own = text[later]
    end = later + stretches.common(later, earlier, first[own + 1] - later)
    start = earlier - stretches.common(later, earlier, earlier - first[own], backward=True)
    lag = later - earlier
    full = end - start >= 2 * lag
    yield start[full], end[full], lag[full]


def text_runs(words: Words, least: int, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word (counted over all texts), length and period of every run, by text, first word and period."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    found = list(_short_lags(words.hash, text, range(1, min(least, len(text))), least))
    stretches, shortest = _Stretches(words.hash, hasher), least
    longest = int(counts.max(initial=0))
    while 2 * shortest <= longest:
        found += _long_lags(stretches, words.first, text, shortest)
        shortest *= 2
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4
    start, end = (np.concatenate([f[i] for f in found]) for i in range(2))
    lag = np.concatenate([np.broadcast_to(f[2], len(f[0])) for f in found])
    order = np.lexsort((lag, end, start))
    start, end, lag = start[order], end[order], lag[order]
    smallest = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(end) != 0)))[: len(start)]
    start, end, lag = start[smallest], end[smallest], lag[smallest]
    order = np.lexsort((lag, start))
    return text[start[order]], start[order], (end - start)[order], lag[order]


def _with_runs(least: int, column: str, out_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        over_bytes, over_words = RollingHash(BYTE_BASE), RollingHash(WORD_BASE)
        for part in text_slices(batches, column):
            words = Words(part.column(column), over_bytes)
            text, start, length, period = text_runs(words, least, over_words)
            edge = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], fields=list(_RUN))
            change = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            collapsed = []
            for i, value in enumerate(part.column(column)):
                own = value.as_py().encode().split()
                if edge[i] < edge[i + 1]:
                    own = [own[j] for j in np.flatnonzero(kept[words.first[i] : words.first[i + 1]])]
                collapsed.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(edge), runs), pa.array(collapsed, pa.string())], names=out_names)

    return run


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS, runs_into: str = "runs", text_into: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text and the text without their repeats.

    ``runs_into`` is an array of ``start`` (a word's number from 0), ``length`` and ``period``, by start, then period. Runs are at
    least ``least`` words and two periods long. ``text_into`` has the words outside runs and those of each run's first period,
    unless another run drops them, joined by one space.
    """
    others = [c for c in docs.columns if c.lower() not in (runs_into.lower(), text_into.lower())]
    inner = docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_col).alias("__text"))
    runs = F.array().cast("array<struct<start:long,length:long,period:long>>")
    schema = inner.withColumn("__runs", runs).withColumn("__collapsed", F.lit("")).schema
    found = inner.mapInArrow(_with_runs(least, "__text", schema.names), schema)
    return found.select(*[F.col(f"`{c}`") for c in others], F.col("__runs").alias(runs_into), F.col("__collapsed").alias(text_into))


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; among equals that with the smallest start, then period. Null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    least = F.array_min(ranked)
    return F.when(least.isNotNull(), F.struct(least["start"].alias("start"), (-least["less"]).alias("length"), least["period"].alias("period")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


ship_by_value(__name__)
