"""The rows of a table that score highest against each query by inner product, found exactly.

A few vectors of the table are drawn as pivots, and every vector belongs to the group of the pivot nearest to it. A group is
summed up by its size, its radius and its members closest to the pivot. These summaries alone bound the scores of a query ``q``:
a member ``x`` of the group of pivot ``p`` scores ``q·p`` give or take ``|q| |x - p|``. So many members surely reach a certain
score, and a group whose members can't reach it has none of the ``k`` best. Queries go only to the groups that are left, where
they are scored against every member; the best of all groups are then merged.

Queries are sent to the groups, not the other way round, because they are fewer. Groups are cut into cells of about
``CELL_ROWS`` rows and queries into blocks, so a group that holds most of the table is searched by many tasks, and a task holds
one cell. What the driver holds depends on the number of pivots only.

Rows: vectors that are null or hold a null, infinite or undefined component take no part, neither do null ids. Vectors of different
sizes are compared over the components that both have. Rows with equal ids stand for one: its best score counts. Equal scores
are ranked by id. Fewer candidates than ``k`` give fewer rows; an empty table gives none. Components beyond ±524,288 count as that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .arrow_text import mix, ship_by_value
from .vectors import matrices, pack, unpack

PIVOTS = 64
CELL_ROWS = 20_000
BLOCK_QUERIES = 200_000
SCORES_AT_ONCE = 4_000_000
ROWS_SENT_AT_ONCE = 100_000

_FOUND = "query_id long, vec_id long, score long"


def _fit(matrix: np.ndarray, size: int) -> np.ndarray:
    return matrix if matrix.shape[1] == size else np.pad(matrix, ((0, 0), (0, size - matrix.shape[1])))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All scores of the rows of ``a`` against those of ``b``, exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _dealt(ids: pa.Array, among: np.ndarray | int) -> np.ndarray:
    """A number from 0 to ``among - 1`` for each id, drawn from its hash."""
    return (mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.asarray(among).astype(np.uint64)).astype(np.int64)


class Pivots:
    """Groups around the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.squares = (self.points**2).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's group and its distance from the pivot."""
        x = vectors.astype(np.float64)
        group = (self.squares - 2 * (x @ self.points.T)).argmin(axis=1)
        return group, np.sqrt(((x - self.points[group]) ** 2).sum(axis=1))


class Summaries:
    """What is known of each group: how many rows, the radius, and the distances of the ``k + 1`` ids closest to the pivot."""

    def __init__(self, pivots: Pivots, rows: list[int], radius: list[float], closest: list[list[float]]):
        self.pivots, self.rows, self.radius = pivots, np.array(rows, dtype=np.int64), np.array(radius)
        self.near_group = np.repeat(np.arange(len(closest)), [len(c) for c in closest])
        self.near = np.array([d for c in closest for d in c])

    def needed(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query (row of ``queries``) and a group that may hold one of its ``k`` best."""
        q = queries.astype(np.float64)
        length = np.sqrt((q**2).sum(axis=1))[:, None]
        middle = q @ self.pivots.points.T
        reach = middle + length * self.radius
        if len(self.near) > k:
            # One of the ids may be the query's own, so k + 1 of them reach the score.
            sure = middle[:, self.near_group] - length * self.near
            least = np.partition(sure, len(self.near) - k - 1, axis=1)[:, len(self.near) - k - 1, None]
            # Scores are whole numbers, so half a point and a part for rounding never leave one out.
            wanted = reach >= least - 0.5 - 1e-9 * np.abs(reach)
        else:
            wanted = np.ones_like(reach, dtype=bool)
        return np.nonzero(wanted & (self.rows > 0))


def _draw_pivots(data: DataFrame, n: int, size: int) -> Pivots:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches):
            yield pa.RecordBatch.from_arrays([ids, pack(_fit(matrix, size))], names=["id", "vector"])

    rows = data.mapInArrow(kept, "id long, vector binary").orderBy(F.xxhash64("id"), "id", "vector").limit(n).collect()
    return Pivots(unpack(pa.array([bytes(r.vector) for r in rows], pa.binary()), size))


def summarise(data: DataFrame, pivots: Pivots, k: int) -> Summaries:
    """One pass over ``data`` (``id``, ``vector``); only a few rows per task and group are shuffled."""
    size, groups = pivots.points.shape[1], len(pivots.points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, radius = np.zeros(groups, dtype=np.int64), np.zeros(groups)
        group, ids, distance = (np.empty(0, dtype=t) for t in (np.int64, np.int64, np.float64))
        for own, matrix in matrices(batches):
            at, away = pivots.nearest(_fit(matrix, size))
            rows += np.bincount(at, minlength=groups)
            np.maximum.at(radius, at, away)
            group, ids, distance = np.concatenate((group, at)), np.concatenate((ids, own.to_numpy(zero_copy_only=False))), np.concatenate((distance, away))
            # An id counts once in a group, with its shortest distance.
            order = np.lexsort((distance, ids, group))
            order = order[np.concatenate(([True], (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)))[: len(order)]]
            order = order[np.lexsort((distance[order], group[order]))]
            place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
            order = order[place <= k]
            group, ids, distance = group[order], ids[order], distance[order]
        every = np.arange(groups)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((every, group))),
                pa.concat_arrays([pa.nulls(groups, pa.int64()), pa.array(ids)]),
                pa.array(np.concatenate((radius, distance))),
                pa.array(np.concatenate((rows, np.zeros(len(ids), dtype=np.int64)))),
            ],
            names=["group", "id", "distance", "rows"],
        )

    parts = data.mapInArrow(run, "group long, id long, distance double, rows long")
    whole = parts.where("id is null").groupBy("group").agg(F.sum("rows").alias("rows"), F.max("distance").alias("radius"))
    # An id that several groups hold counts in one of them.
    ids = parts.where("id is not null").groupBy("id").agg(F.min(F.struct("group", "distance")).alias("of")).select("of.*")
    closest = ids.groupBy("group").agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("closest"))
    found = {r.group: r for r in whole.join(closest, "group", "left").collect()}
    every = [found.get(g) for g in range(groups)]
    return Summaries(pivots, [r.rows if r else 0 for r in every], [r.radius if r else 0.0 for r in every], [r.closest or [] if r else [] for r in every])


def _best(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best ids of a cell for each query. ``ids`` are sorted."""
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    at_once = max(1, SCORES_AT_ONCE // len(ids))
    for start in range(0, len(queries), at_once):
        own = query_ids[start : start + at_once]
        score = inner_products(queries[start : start + at_once], data)
        if len(first) < len(ids):
            score = np.maximum.reduceat(score, first, axis=1)
        names = ids[first]
        score[names == own[:, None]] = np.iinfo(np.int64).min
        most = min(k, len(names))
        least = np.partition(score, len(names) - most, axis=1)[:, len(names) - most, None]
        row, at = np.nonzero((score >= least) & (score > np.iinfo(np.int64).min))
        value = score[row, at]
        # Rows come in order of id, so a stable sort leaves the smaller id first among equals.
        order = np.lexsort((-value, row))
        place = np.arange(len(order)) - np.searchsorted(row, row)
        order = order[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(own[row[order]]), pa.array(names[at[order]]), pa.array(value[order])], names=["query_id", "vec_id", "score"])


def _search(size: int, k: int):
    """Scores the queries of each cell. Rows are sorted by cell and block, the cell's data before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, data, ids = None, [], None, None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
            edges = np.flatnonzero(np.any(np.diff(keys, axis=0) != 0, axis=1)) + 1
            for a, b in zip(np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))):
                cell, is_query = tuple(keys[a][:3]), keys[a][3]
                if cell != current:
                    current, parts, data = cell, [], None
                own = batch.column(4).slice(a, b - a).to_numpy(zero_copy_only=False), unpack(batch.column(5).slice(a, b - a), size)
                if not is_query:
                    parts.append(own)
                elif parts:
                    if data is None:
                        ids, data = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                        order = np.argsort(ids, kind="stable")
                        ids, data = ids[order], data[order]
                    yield from _best(own[1], own[0], data, ids, k)

    return run


def top_matches(
    queries: DataFrame, data: DataFrame, k: int = 5, pivots: int = PIVOTS, cell_rows: int = CELL_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows of ``data`` for each query.

    Both tables have the columns ``id`` and ``vector``. A row of ``data`` with the query's own id is no candidate.
    """
    spark = data.sparkSession
    queries, data = (t.where(F.col("id").isNotNull() & F.col("vector").isNotNull()) for t in (queries, data))
    n_queries, query_size = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(query_size or 0, data.agg(F.max(F.size("vector"))).first()[0] or 0)
    groups = _draw_pivots(data, pivots, size)
    if not n_queries or not len(groups.points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = summarise(data, groups, k)
    cells = np.maximum(-(-known.rows // cell_rows), 1)
    blocks = -(-n_queries // block_queries)
    at_once = max(1, ROWS_SENT_AT_ONCE // int(cells.sum()))
    names = ["group", "cell", "block", "is_query", "id", "vector"]

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches):
            matrix = _fit(matrix, size)
            for start in range(0, len(matrix), at_once):
                some, own = matrix[start : start + at_once], ids.slice(start, at_once)
                row, group = known.needed(some, k)
                each = np.repeat(np.arange(len(row)), cells[group])
                cell = np.arange(len(each)) - np.searchsorted(each, each)
                row, group = row[each], group[each]
                block = _dealt(own, blocks)[row]
                columns = [pa.array(x) for x in (group, cell, block, np.ones_like(row))]
                yield pa.RecordBatch.from_arrays([*columns, own.take(pa.array(row)), pack(some).take(pa.array(row))], names=names)

    def place_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches):
            matrix = _fit(matrix, size)
            group, _ = groups.nearest(matrix)
            cell, packed = _dealt(ids, cells[group]), pack(matrix)
            for block in range(blocks):
                columns = [pa.array(x) for x in (group, cell, np.full_like(group, block), np.zeros_like(group))]
                yield pa.RecordBatch.from_arrays([*columns, ids, packed], names=names)

    schema = "group long, cell long, block long, is_query long, id long, vector binary"
    placed = data.mapInArrow(place_data, schema).union(queries.mapInArrow(place_queries, schema))
    key = ["group", "cell", "block"]
    # The work lies in the scores, not in the bytes, so the number of tasks follows the cells.
    tasks = min(int(cells.sum()) * blocks, 20_000)
    found = placed.repartition(tasks, *key).sortWithinPartitions(*key, "is_query").mapInArrow(_search(size, k), _FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_matches(spark: SparkSession, source_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """For every embedding whose id is divisible by ``every`` the ``k`` others that score highest."""
    data = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return top_matches(data.where(F.col("id") % every == 0), data, k)


ship_by_value(__name__)
