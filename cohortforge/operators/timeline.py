"""Values as they stood at many dates of the same patient.

Joining every event to every date multiplies the two. Here events and dates are put in one order instead, and a single
sweep carries the last value forward from event to date, so the work grows with their sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of(time: str | Column) -> Column:
    """The first day of the month, the usual piece of a patient's time line."""
    return F.trunc(F.col(time).cast("date") if isinstance(time, str) else time.cast("date"), "month")


def carry_forward(
    events: DataFrame, dates: DataFrame, keys: list[str], time_col: str, value_col: str, date_col: str, tasks: int | None = None
) -> DataFrame:
    """``dates`` with the last event of the same ``keys`` up to each of them: its ``time_col`` and ``value_col``.

    An event at the very date counts. Of events at one time the largest value is taken. Both new columns are null before the
    first event; rows with a null key or date are left out.

    The sweep runs within months. What earlier months leave behind is one row for each, swept on its own, so a key that
    holds most events is spread over as many tasks as it has months. ``tasks`` sets how many share the sweep; by default the
    session's settings do, and then each sorts more the more data there is.
    """
    event = F.struct(F.col(time_col).alias("at"), F.col(value_col).alias("value"))
    known = [F.col(k).isNotNull() for k in keys]
    happened = events.filter(F.col(time_col).isNotNull() & F.col(value_col).isNotNull()).select(
        *keys, F.col(time_col).alias("_at"), event.alias("_event"), F.lit(False).alias("_asked")
    )
    asked = dates.filter(F.col(date_col).isNotNull()).select(
        *keys, F.col(date_col).alias("_at"), F.lit(True).alias("_asked"), F.struct(*[F.col(f"`{c}`") for c in dates.columns]).alias("_date")
    )
    line = happened.unionByName(asked, allowMissingColumns=True).withColumn("_month", month_of("_at"))
    for condition in known:
        line = line.filter(condition)
    if tasks is not None:
        line = line.repartition(tasks, *keys, "_month")

    within = Window.partitionBy(*keys, "_month").orderBy("_at", "_asked", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = line.withColumn("_last", F.last("_event", ignorenulls=True).over(within)).filter("_asked")
    months = line.groupBy(*keys, "_month").agg(F.max("_event").alias("_event"))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = months.select(*keys, "_month", F.last("_event", ignorenulls=True).over(earlier).alias("_before"))
    found = swept.join(left_behind, [*keys, "_month"]).withColumn("_found", F.coalesce("_last", "_before"))
    return found.select("_date.*", F.col("_found.at").alias(time_col), F.col("_found.value").alias(value_col))
