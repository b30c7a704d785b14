"""Connected components of an undirected graph, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..staging import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """``node`` and the smallest node it is connected to, ``component``, for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then every node links its smaller neighbours likewise. The number of steps grows with the logarithm
    of the longest chain, not with its length. Each step is a written table, so a lost executor costs one step.
    Nodes without an edge have no row.
    """

    def step(links: DataFrame, name: str, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node")
        near = both.join(least, both.a == least.node)
        out = near.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
        return workspace.write(out.where("a <> b").distinct(), name)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = workspace.write(edges.where("a <> b").select("a", "b").distinct(), "links-0")
    before, n = state(links), 0
    while True:
        n += 1
        links = step(step(links, f"larger-{n}", True), f"links-{n}", False)
        now = state(links)
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
