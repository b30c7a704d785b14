"""Vocabulary operators: concept validity, hierarchy expansion, name lookups.

The concept table has a fixed size per vocabulary release (millions of rows
for a full release), so none of these operators forces a broadcast of it.
Where a lookup only needs the concepts a fact table actually uses, the
dimension is first pruned to those ids; adaptive execution then broadcasts
the pruned side once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import AFIB_ROOT


def valid_concepts(concept: DataFrame) -> DataFrame:
    """Concepts that are not deprecated (``invalid_reason`` is null).

    Validity dates are not consulted.
    """
    return concept.filter(F.col("invalid_reason").isNull())


def descendant_ids(concept_ancestor: DataFrame, root: int = AFIB_ROOT, alias: str = "concept_id") -> DataFrame:
    """Ids linked below ``root`` by any closure row, the root itself only through a self row."""
    return (
        concept_ancestor.filter(F.col("ancestor_concept_id") == F.lit(root))
        .select(F.col("descendant_concept_id").alias(alias))
    )


def phenotype_concept_set(concept: DataFrame, concept_ancestor: DataFrame, root: int = AFIB_ROOT) -> DataFrame:
    """Valid descendants of ``root`` through the precomputed closure.

    Returns ``(concept_id, concept_name)``, one row per concept. Deprecated
    descendants and ids missing from ``concept`` are left out.
    """
    return (
        valid_concepts(concept)
        .join(descendant_ids(concept_ancestor, root), "concept_id", "left_semi")
        .select("concept_id", "concept_name")
    )


def codes_by_title(d_icd_diagnoses: DataFrame, phrase: str = "atrial fibrillation") -> DataFrame:
    """Diagnosis codes whose lower-cased title contains the lower-cased phrase.

    Nothing is trimmed or folded; codes keep their leading zeros.
    """
    return d_icd_diagnoses.filter(F.lower("long_title").contains(F.lower(F.lit(phrase)))).select(
        "icd_code", "icd_version", "long_title"
    )


def standard_name_lookup(concept: DataFrame) -> DataFrame:
    """Each lower-cased standard concept name with the smallest concept id carrying it.

    ``invalid_reason`` is not consulted; blanks are kept, so a trailing blank
    makes a different name.
    """
    return (
        concept.filter(F.col("standard_concept") == F.lit("S"))
        .groupBy(F.lower("concept_name").alias("match_name"))
        .agg(F.min("concept_id").alias("matched_concept_id"))
    )


def concept_names(concept: DataFrame, id_col: str, name_col: str, valid_only: bool) -> DataFrame:
    """The ``(id_col, name_col)`` lookup over all or only the valid concepts."""
    dim = valid_concepts(concept) if valid_only else concept
    return dim.select(F.col("concept_id").alias(id_col), F.col("concept_name").alias(name_col))


def decode_concepts(
    df: DataFrame,
    concept: DataFrame,
    id_col: str,
    name_col: str,
    *,
    required: bool,
    valid_only: bool,
) -> DataFrame:
    """Add the name of the concept in ``id_col`` as ``name_col``.

    ``required`` keeps only rows whose concept exists (inner join); otherwise
    the name is null when there is no match (left join).
    """
    names = concept_names(concept, id_col, name_col, valid_only)
    return df.join(names, id_col, "inner" if required else "left")
