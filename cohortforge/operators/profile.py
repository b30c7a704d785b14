"""Cohort profiles: continuous and categorical summaries printed as text.

A profile row is ``(variable_role, variable_name, data_type, category_value,
metric_mean_or_count, metric_sd_or_proportion)``. All continuous variables
are summarised in one aggregate pass and all categorical ones in another,
whatever their number; proportions divide by the row count of the whole
input, computed in the same pass.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import decimal_text, percent_of

PROFILE_COLUMNS = [
    "variable_role",
    "variable_name",
    "data_type",
    "category_value",
    "metric_mean_or_count",
    "metric_sd_or_proportion",
]


def continuous_summary(df: DataFrame, variables: list[tuple[str, str, str]]) -> DataFrame:
    """Mean and sample SD of each ``(role, name, column)``, nulls ignored, to two places.

    Null when undefined: no values for the mean, fewer than two for the SD.
    """
    aggs = []
    for i, (_, _, column) in enumerate(variables):
        value = F.col(column).cast("double")
        aggs += [F.avg(value).alias(f"_m{i}"), F.stddev_samp(value).alias(f"_s{i}")]
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(role).alias("variable_role"),
                F.lit(name).alias("variable_name"),
                F.lit("Continuous").alias("data_type"),
                F.lit("N/A").alias("category_value"),
                decimal_text(F.col(f"_m{i}"), 2).alias("metric_mean_or_count"),
                decimal_text(F.col(f"_s{i}"), 2).alias("metric_sd_or_proportion"),
            )
            for i, (role, name, _) in enumerate(variables)
        ]
    )
    return one_row.select(F.inline(rows))


def categorical_summary(
    df: DataFrame, variables: list[tuple[str, str, Column, bool]]
) -> DataFrame:
    """Count and percentage of all rows per category of each ``(role, name, column, keep_null)``.

    ``keep_null`` makes null its own category; otherwise null values are not
    counted (as an unpivot drops them) while the denominator still counts
    every row. The row count rides along as an extra category so everything
    is one grouped pass; the share is attached over the few grouped rows.
    """
    entries = [
        F.struct(F.lit(None).cast("string").alias("r"), F.lit(None).cast("string").alias("n"), F.lit(None).cast("string").alias("v"))
    ]
    for role, name, column, keep_null in variables:
        value = column.cast("string")
        entry = F.struct(F.lit(role).alias("r"), F.lit(name).alias("n"), value.alias("v"))
        entries.append(entry if keep_null else F.when(column.isNotNull(), entry))
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).filter(F.col("e").isNotNull())
    counts = exploded.groupBy(F.col("e.r").alias("variable_role"), F.col("e.n").alias("variable_name"), F.col("e.v").alias("category_value")).agg(
        F.count(F.lit(1)).alias("_count")
    )
    total = F.max(F.when(F.col("variable_role").isNull(), F.col("_count"))).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("variable_role").isNotNull())
        .select(
            "variable_role",
            "variable_name",
            F.lit("Categorical").alias("data_type"),
            "category_value",
            F.col("_count").cast("string").alias("metric_mean_or_count"),
            percent_of(F.col("_count"), F.col("_total"), 1).alias("metric_sd_or_proportion"),
        )
    )


def target_columns(df: DataFrame, pattern: str = "^target_") -> list[str]:
    """Label columns chosen by a regular expression over the column names."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c)]


def target_variables(df: DataFrame, pattern: str = "^target_", prefix: str = "target_") -> list[tuple[str, str, Column, bool]]:
    """Categorical variables for every label column; the name drops ``prefix``."""
    return [("Target / Outcome", c.replace(prefix, ""), F.col(c), False) for c in target_columns(df, pattern)]


def stack_summaries(*blocks: DataFrame) -> DataFrame:
    """Stack summary blocks under one schema (by name)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks)


def order_profile(profile: DataFrame) -> DataFrame:
    """Continuous rows first, then role, variable and category ascending, nulls last."""
    return profile.orderBy(
        F.desc("data_type"),
        F.asc_nulls_last("variable_role"),
        F.asc_nulls_last("variable_name"),
        F.asc_nulls_last("category_value"),
    )


def attach_concept_ids(profile: DataFrame, lookup: DataFrame, fixed: Column | None = None) -> DataFrame:
    """Concept id for demographic categories by lower-cased name; a fixed id takes priority.

    ``lookup`` is ``(match_name, matched_concept_id)``; only Categorical
    Demographics rows are matched. The profile side is a handful of rows.
    """
    matchable = (F.col("data_type") == "Categorical") & (F.col("variable_role") == "Demographics")
    keyed = profile.withColumn("_match", F.when(matchable, F.lower("category_value")))
    joined = keyed.join(lookup, keyed["_match"] == lookup["match_name"], "left")
    fixed_id = fixed if fixed is not None else F.lit(None).cast("bigint")
    return joined.withColumn("omop_concept_id", F.coalesce(fixed_id, F.col("matched_concept_id"))).drop(
        "_match", "match_name", "matched_concept_id"
    )


def case_counts(index: DataFrame, labels: DataFrame, matrix: DataFrame) -> DataFrame:
    """One row with the case count at the index, label and matrix stages, in one pass."""
    stages = (
        index.select(F.lit(0).alias("_stage"), (F.col("is_target") == 1).alias("_case"))
        .unionByName(labels.select(F.lit(1).alias("_stage"), (F.col("target_ecg_afib") == 1).alias("_case")))
        .unionByName(matrix.select(F.lit(2).alias("_stage"), (F.col("target_ecg_afib") == 1).alias("_case")))
    )
    return stages.agg(
        F.count_if((F.col("_stage") == 0) & F.col("_case")).alias("cases_in_index"),
        F.count_if((F.col("_stage") == 1) & F.col("_case")).alias("cases_in_labels"),
        F.count_if((F.col("_stage") == 2) & F.col("_case")).alias("cases_in_matrix"),
    )
