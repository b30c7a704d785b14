"""Following retired concepts to the ones that replace them, so that old records count under today's codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..staging import Workspace


def replacement_links(concept_relationship: DataFrame) -> DataFrame:
    """The vocabulary's own links from a retired concept to its replacement, as ``(concept_id, replaced_by)``."""
    valid = (F.col("relationship_id") == "Concept replaced by") & F.col("invalid_reason").isNull()
    return concept_relationship.filter(valid).select(F.col("concept_id_1").alias("concept_id"), F.col("concept_id_2").alias("replaced_by"))


def current_concepts(concept: DataFrame, links: DataFrame, ws: Workspace) -> DataFrame:
    """Every concept with the valid one that stands for it today, as ``(concept_id, current_concept_id)``.

    A valid concept stands for itself, a retired one for the first valid concept on its chain of ``links``. There is none
    (null) if the chain ends before, leaves ``concept`` or runs in a circle. Of several links of a concept the one to the
    smallest id counts.

    Each round replaces a concept's pointer by that of the concept it points to, so a chain of a million links takes 20 rounds.
    A round that brings no concept to its end shows that all those left run in circles. Rounds are written tables.
    """
    valid = F.col("invalid_reason").isNull()
    nodes = concept.select("concept_id", valid.alias("_valid")).filter(F.col("concept_id").isNotNull()).distinct()
    chosen = links.groupBy("concept_id").agg(F.min("replaced_by").alias("_link"))
    # A pointer out of the table leads nowhere, like a missing one.
    targets = nodes.select(F.col("concept_id").alias("_link"), F.col("_valid").alias("_link_valid"))
    start = nodes.join(chosen, "concept_id", "left").join(targets, "_link", "left")
    pointers = ws.write(
        start.select(
            "concept_id",
            F.when(F.col("_valid"), F.col("concept_id")).when(F.col("_link_valid").isNotNull(), F.col("_link")).alias("at"),
            (F.col("_valid") | F.coalesce("_link_valid", F.lit(True))).alias("done"),
        ),
        "pointers-0",
    )
    n, left = 0, pointers.filter(~F.col("done")).count()
    while left:
        following = pointers.select(F.col("concept_id").alias("at"), F.col("at").alias("_next"), F.col("done").alias("_next_done"))
        moved = pointers.filter(~F.col("done")).join(following, "at").select("concept_id", F.col("_next").alias("at"), F.col("_next_done").alias("done"))
        n += 1
        pointers = ws.write(pointers.filter("done").unionByName(moved), f"pointers-{n}")
        before, left = left, pointers.filter(~F.col("done")).count()
        if left == before:
            break
    return pointers.select("concept_id", F.when(F.col("done"), F.col("at")).alias("current_concept_id"))


def case_index_by_current_concept(condition_occurrence: DataFrame, current: DataFrame, concept_set: DataFrame) -> DataFrame:
    """Earliest diagnosis per person whose current concept is in ``concept_set``, and the earliest without replacements.

    ``old_index_date`` is null for persons who are cases only through a replaced concept.
    """
    counted = current.join(concept_set.select(F.col("concept_id").alias("current_concept_id")), "current_concept_id", "left_semi")
    counted = counted.select(F.col("concept_id").alias("condition_concept_id"), (F.col("concept_id") == F.col("current_concept_id")).alias("_as_is"))
    events = condition_occurrence.select("person_id", "condition_concept_id", "condition_start_date").join(counted, "condition_concept_id")
    return events.groupBy("person_id").agg(
        F.min("condition_start_date").alias("index_date"), F.min(F.when(F.col("_as_is"), F.col("condition_start_date"))).alias("old_index_date")
    )
