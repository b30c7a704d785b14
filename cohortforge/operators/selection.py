"""Exact medians, percentiles and running totals in value order, for groups of any size.

Sorting a group takes one task. Here a large group is first cut at approximate percentiles into ranges of values, whose totals are
a few rows. They show in which range a percentile lies, and what comes before each range, so only ranges are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..staging import Workspace

RANGES = 64
ROWS_PER_TASK = 1_000_000


def _in_ranges(df: DataFrame, key: list[str], value_col: str, rows_per_task: int) -> DataFrame:
    """``df`` with ``_range``, which rises with the value; groups of up to ``rows_per_task`` rows have one range."""
    shares = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    large = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value_col, shares, F.lit(1000)).alias("_cuts"))
    cuts = large.filter(F.col("_n") > rows_per_task).select(*key, "_cuts")
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(value_col)))
    return df.join(cuts, key, "left").withColumn("_range", F.when(F.col("_cuts").isNull(), 0).otherwise(below)).drop("_cuts")


def total_before(df: DataFrame, group: str, value_col: str, amount_col: str, into: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with the sum of ``amount_col`` over the rows of the same ``group`` with a smaller value.

    A group's values must be distinct. Rows with a null group are left out.
    """
    cut = _in_ranges(df, [group], value_col, rows_per_task)
    within = Window.partitionBy(group, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cut.groupBy(group, "_range").agg(F.sum(amount_col).alias("_total"))
    ranges = ranges.select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    placed = cut.withColumn("_within", F.coalesce(F.sum(amount_col).over(within), F.lit(0))).join(ranges, [group, "_range"])
    return placed.select(*df.columns, (F.col("_before") + F.col("_within")).alias(into))


def percentiles(
    df: DataFrame, groups: list[str], value_col: str, shares: dict[str, float], ws: Workspace, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """One row per group with a column for each of ``shares``, such as ``{"median": 0.5}``; nulls in ``groups`` are a group.

    A percentile between two values is interpolated, so the median of an even number is the mean of the middle two. Null values don't
    count; groups without any value have no row.
    """
    counted = df.filter(F.col(value_col).isNotNull()).groupBy(F.struct(*groups).alias("_group"), F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counted = ws.write(counted, "counted")
    sizes = counted.groupBy("_group").agg(F.sum("_n").alias("_size"))
    place = lambda share: (F.col("_size") - 1) * F.lit(float(share))
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(place(s)), F.ceil(place(s))) for s in shares.values()])))
    rows = counted.join(sizes.select("_group", F.explode(ranks).alias("_rank")), "_group").withColumn("_skip", F.col("_rank"))
    key, n = ["_group", "_rank"], 0
    while (counted.groupBy("_group") if not n else rows.groupBy(*key)).count().filter(F.col("count") > rows_per_task).limit(1).count():
        # Of each large group only the range that holds the wanted rank is kept.
        cut = _in_ranges(rows, key, "_value", rows_per_task)
        totals = cut.groupBy(*key, "_skip", "_range").agg(F.sum("_n").alias("_total"))
        earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        holding = totals.filter((F.col("_before") <= F.col("_skip")) & (F.col("_skip") < F.col("_before") + F.col("_total")))
        kept = cut.drop("_skip").join(holding.drop("_total"), [*key, "_range"])
        n += 1
        rows = ws.write(kept.select(*key, "_value", "_n", (F.col("_skip") - F.col("_before")).alias("_skip")), f"narrowed-{n}")
    upto = F.sum("_n").over(Window.partitionBy(*key).orderBy("_value"))
    found = rows.withColumn("_upto", upto).filter(F.col("_upto") > F.col("_skip")).groupBy(*key).agg(F.min("_value").alias("_value"))
    by_rank = found.groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at")).join(sizes, "_group")

    def value(share: float):
        low, high = F.floor(place(share)), F.ceil(place(share))
        part = place(share) - low
        return F.col("_at")[low] * (1 - part) + F.col("_at")[high] * part

    return by_rank.select("_group.*", *[value(share).alias(name) for name, share in shares.items()])
