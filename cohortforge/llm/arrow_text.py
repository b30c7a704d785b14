"""Words and rolling hashes over Arrow text columns, computed on whole arrays inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
SLICE_BYTES = 4 << 20
"""Text handled at once, which bounds a task's memory; one longer text is a slice of its own."""


def ship_by_value(module_name: str) -> None:
    """Send the functions of a module along with the tasks, so executors need not have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Polynomial (Rabin-Karp) hashes modulo 2**64 of many spans of one array, from its prefix sums."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of ``values[start:end]`` for each span; equal content gives equal hashes wherever it stands."""
        if len(values) >= len(self.up):
            size = max(len(values) + 1, 1 << 16)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, self.up[: len(values)], out=sums[1:])
        np.cumsum(sums[1:], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, column, text)
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        start = 0
        while start < len(text):
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = max(start + 1, min(end, len(text)))
            yield batch.slice(start, end - start)
            start = end


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes as numbers to hash, none of them 0."""
    return np.add(data, 1, dtype=np.uint64)


class Words:
    """The words (runs of bytes other than ASCII white space) of a slice of texts.

    ``first[d] : first[d + 1]`` are the words of text ``d``, ``data[offsets[d] : offsets[d + 1]]`` its bytes; ``start``
    and ``end`` are byte positions in ``data``; ``hash`` has one value per word, the same for equal words in every task.
    """

    def __init__(self, text: pa.LargeStringArray, hasher: RollingHash):
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        raw = text.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate(([False], solid[:-1])) if len(data) else solid
        after = np.concatenate((solid[1:], [False])) if len(data) else solid
        self.data, self.offsets = data, offsets
        self.start = np.flatnonzero(solid & (~before | edge[:-1]))
        self.end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = hasher.spans(letters(data), self.start, self.end)


def windows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (as an index over all words) and text of every run of ``length`` words inside one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    begun = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - begun[owner] + first[:-1][owner], owner


ship_by_value(__name__)
