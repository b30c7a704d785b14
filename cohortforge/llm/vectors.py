"""Embedding columns as matrices of whole numbers, so that distances and scores are exact and the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .arrow_text import ship_by_value

SCALE = 256
LARGEST = 1 << 27
"""Whole numbers are cut to this size, so that sums over up to 64 squared differences fit 64 bits."""
ROWS_AT_ONCE = 4096


def matrices(batches: Iterator[pa.RecordBatch], scale: int = SCALE, size: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of batches whose first column is an id and whose second is a list of numbers.

    Each component ``x`` becomes ``floor(scale * x)``. Null vectors and those with a null, infinite or undefined component
    are left out. With ``size`` only vectors of that many components are kept.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            lists = batch.column(1)
            lengths = pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            values = pc.list_flatten(lists).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
            good = lengths >= 0 if size is None else lengths == size
            good[owner[~np.isfinite(values)]] = False
            numbers = np.clip(np.floor(values[good[owner]] * scale), -LARGEST, LARGEST).astype(np.int64)
            rows = np.flatnonzero(good)
            width = size if size is not None else int(lengths[rows].max(initial=0))
            if len(numbers) == len(rows) * width:
                matrix = numbers.reshape(len(rows), width)
            else:
                # Shorter vectors end in zeros.
                matrix = np.zeros((len(rows), width), dtype=np.int64)
                matrix[np.arange(width) < lengths[rows][:, None]] = numbers
            yield batch.column(0).take(pa.array(rows)), matrix


def pack(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix, 4 bytes a component."""
    width = matrix.shape[1] * 4
    ends = np.arange(len(matrix) + 1, dtype=np.int64) * width
    data = pa.py_buffer(matrix.astype("<i4").tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(ends.tobytes()), data]).cast(pa.binary())


def unpack(column: pa.Array, width: int) -> np.ndarray:
    """The matrix that :func:`pack` made ``column`` of, with zeros up to ``width`` components."""
    rows = column.to_pylist()
    if all(len(r) == width * 4 for r in rows):
        return np.frombuffer(b"".join(rows), dtype="<i4").reshape(len(rows), width).astype(np.int64)
    return np.frombuffer(b"".join(r.ljust(width * 4, b"\0") for r in rows), dtype="<i4").reshape(len(rows), width).astype(np.int64)


ship_by_value(__name__)
