"""Clustering embeddings around centroids, in whole numbers, so that every run and machine gives the same clusters.

The nearest centroid is found by a tournament. Between two centroids lies a plane, and the side on which a vector lies
says which of them is nearer. The planes of all pairs are computed once a round; a vector then meets the centroids in turn,
each time against the best so far, so ``k - 1`` tests settle it. A vector on the plane goes to the smaller
number. Only the distance to the winner is computed.

A round reads the table once and sends sums for each centroid, never vectors, so the driver holds ``k`` vectors
whatever the table's size, and a lost executor costs the tasks it was running.

Rows: vectors that are null, of another size, or hold a null, infinite or undefined component belong to no cluster and are left
out. Repeated rows count each. A vector with a null id is clustered but never starts a cluster. With fewer vectors than clusters
there are as many clusters as vectors; an empty table gives no rows. Components beyond ±524,288 count as that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .arrow_text import ship_by_value
from .vectors import matrices, pack, unpack

CLUSTERS = 40
ROUNDS = 5


class Tournament:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number of equals, and its squared distance."""
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        apart = vectors - self.centroids[best]
        return best, np.einsum("ij,ij->i", apart, apart)


def first_centroids(vectors: DataFrame, k: int, seed: int, size: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 under ``seed``, in the order of these."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches, size=size):
            yield pa.RecordBatch.from_arrays([ids, pack(matrix)], names=["id", "vector"])

    known = vectors.where(F.col("id").isNotNull()).mapInArrow(kept, "id long, vector binary")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = known.orderBy(key, "vector").limit(k).collect()
    return unpack(pa.array([bytes(r.vector) for r in rows], pa.binary()), size)


def _sums(tournament: Tournament, size: int):
    """Per centroid the sum of each component, under position -1 the number of vectors, and under -2 the summed distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(tournament.centroids)
        totals = np.zeros((k, size + 2), dtype=np.int64)
        for _, matrix in matrices(batches, size=size):
            best, distance = tournament.nearest(matrix)
            order = np.argsort(best, kind="stable")
            members, first = np.unique(best[order], return_index=True)
            columns = np.column_stack((distance, np.ones(len(matrix), dtype=np.int64), matrix))[order]
            if len(members):
                totals[members] += np.add.reduceat(columns, first, axis=0)
        cluster, position = np.divmod(np.arange(totals.size), size + 2)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(position - 2), pa.array(totals.ravel())], names=["cluster", "position", "total"])

    return run


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> list[dict[int, int]]:
    """For each centroid, what :func:`_sums` adds up, over the whole table."""
    size = centroids.shape[1]
    parts = vectors.mapInArrow(_sums(Tournament(centroids), size), "cluster long, position long, total long")
    # Totals over all tasks can exceed 64 bits.
    rows = parts.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    out: list[dict[int, int]] = [{} for _ in centroids]
    for r in rows:
        out[r.cluster][r.position] = int(r.total)
    return out


def fit_centroids(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, size: int = 64) -> np.ndarray:
    """Centroids after ``rounds`` rounds of moving each to the mean of its vectors, rounded down; one without any stays."""
    centroids = first_centroids(vectors, k, seed, size)
    for _ in range(rounds if len(centroids) else 0):
        sums = cluster_sums(vectors, centroids)
        centroids = np.array([[s[i] // s[-1] for i in range(size)] if s.get(-1) else old for s, old in zip(sums, centroids.tolist())], dtype=np.int64)
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and ``distance`` (squared) of every vector of ``vectors`` (``id``, ``vector``)."""
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    tournament = Tournament(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in matrices(batches, size=centroids.shape[1]):
            best, distance = tournament.nearest(matrix)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(run, schema)


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its cluster, how tight that is and the whole clustering, and a digest of the centroid."""
    vectors = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    centroids = fit_centroids(vectors)
    spread = [s.get(-2, 0) for s in cluster_sums(vectors, centroids)] if len(centroids) else []
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, s, sum(spread), d) for i, (s, d) in enumerate(zip(spread, digests))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    found = assign_clusters(vectors, centroids).join(F.broadcast(clusters), "cluster")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


ship_by_value(__name__)
