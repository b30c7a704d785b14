"""Rebuilding a concept hierarchy closure from its direct parent-child links.

The closure is grown level by level: level ``k`` holds the distinct
``(ancestor, descendant)`` pairs joined by a walk of exactly ``k`` links, and
level ``k + 1`` is level ``k`` joined to the links on its descendant. The
shortest and longest separation of a pair are the first and last level it
appears on. Each level is written to the workspace before the next is built,
so the lineage stays one join deep however deep the hierarchy is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..staging import Workspace


class HierarchyCycleError(ValueError):
    """Raised when the links contain a cycle, so the longest separation is unbounded."""


def direct_links(concept_ancestor: DataFrame) -> DataFrame:
    """Parent-child pairs: closure rows with a shortest separation of one."""
    return (
        concept_ancestor.filter(F.col("min_levels_of_separation") == 1)
        .select(F.col("ancestor_concept_id").alias("a"), F.col("descendant_concept_id").alias("d"))
        .distinct()
    )


def self_links(concept_ancestor: DataFrame) -> DataFrame:
    """Concepts that carry a level-0 row of their own."""
    return (
        concept_ancestor.filter(
            (F.col("min_levels_of_separation") == 0) & (F.col("ancestor_concept_id") == F.col("descendant_concept_id"))
        )
        .select(F.col("ancestor_concept_id").alias("c"))
        .distinct()
    )


def closure_from_links(links: DataFrame, selfs: DataFrame, ws: Workspace) -> DataFrame:
    """All pairs joined by a directed path, with the fewest and most links on any path.

    ``links`` is ``(a, d)``, ``selfs`` is ``(c)``; each concept in ``selfs``
    also gets ``(c, c, 0, 0)``. Raises :class:`HierarchyCycleError` if paths
    keep growing beyond the number of linked concepts.
    """
    links = ws.write(links, "links")
    max_depth = links.select(F.explode(F.array("a", "d")).alias("n")).distinct().count()
    step = links.select(F.col("a").alias("_mid"), F.col("d").alias("_next"))
    depth = 1
    level = ws.write(links.select("a", "d"), "levels/depth=1")
    while not level.isEmpty():
        depth += 1
        if depth > max_depth + 1:
            raise HierarchyCycleError("the parent-child links contain a cycle")
        following = level.join(step, level["d"] == step["_mid"]).select(level["a"], step["_next"].alias("d")).distinct()
        level = ws.write(following, f"levels/depth={depth}")
    paths = (
        ws.read("levels")
        .groupBy("a", "d")
        .agg(F.min("depth").alias("min_levels_of_separation"), F.max("depth").alias("max_levels_of_separation"))
    )
    own = selfs.select(
        F.col("c").alias("a"), F.col("c").alias("d"),
        F.lit(0).alias("min_levels_of_separation"), F.lit(0).alias("max_levels_of_separation"),
    )
    return paths.unionByName(own).select(
        F.col("a").cast("bigint").alias("ancestor_concept_id"),
        F.col("d").cast("bigint").alias("descendant_concept_id"),
        F.col("min_levels_of_separation").cast("int"),
        F.col("max_levels_of_separation").cast("int"),
    )
