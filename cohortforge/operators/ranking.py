"""Numbering the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, groups: list[str], part: Column, order: list[str], into: str) -> DataFrame:
    """``df`` with ``into``, which numbers the rows of each group from 0 by ``part``, then ``order``.

    Rows are numbered in the parts of a group and moved by the sizes of the parts before, so a group that holds most
    rows is numbered by many tasks. ``part`` must have few distinct values. Rows with a null in ``groups`` are left out.
    """
    parted = df.withColumn("_part", part)
    within = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = parted.withColumn("_within", within).join(offsets, [*groups, "_part"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within") - 1).alias(into))
