"""Approximate summaries that stay cheap on very large tables.

* :func:`feature_coverage` estimates distinct persons per feature name with
  HyperLogLog++ (``approx_count_distinct``), then recounts exactly the
  features whose estimate is small, where relative error would show most.
* :func:`lab_quantiles` gives per-item quartiles with ``percentile_approx``
  after collapsing re-delivered lab rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_BELOW = 200
"""Features whose estimate is below this are recounted exactly."""


def feature_coverage(tall: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """``(feature_name, n_rows, n_persons)`` per distinct non-null feature name.

    ``n_rows`` is exact. ``n_persons`` is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``, replaced by the exact distinct count
    when the estimate is below ``exact_below``; it is kept within
    ``1 <= n_persons <= n_rows``.
    """
    named = tall.filter(F.col("feature_name").isNotNull()).select("feature_name", "subject_id")
    est = named.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("subject_id", rsd).alias("_est")
    )
    small = est.filter(F.col("_est") < exact_below).select("feature_name")
    exact = (
        named.join(small, "feature_name", "left_semi")
        .distinct()
        .groupBy("feature_name")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = est.join(exact, "feature_name", "left")
    persons = F.coalesce(F.col("_exact"), F.col("_est"))
    return joined.select(
        "feature_name",
        "n_rows",
        F.greatest(F.lit(1).cast("bigint"), F.least(persons, F.col("n_rows"))).cast("bigint").alias("n_persons"),
    )


def lab_quantiles(labevents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(itemid, n_values, p25, p50, p75)`` over numeric results, each lab event once.

    Copies of a re-delivered event are identical, so they collapse on
    ``(itemid, labevent_id)``, which spreads evenly across partitions; the
    per-item aggregate is then combined map-side, so a hot item costs no
    more than a cold one per task. ``percentile_approx`` ranks are within
    ``n / accuracy`` of the exact ones.
    """
    events = (
        labevents.filter(F.col("valuenum").isNotNull())
        .select("itemid", "labevent_id", "valuenum")
        .dropDuplicates(["itemid", "labevent_id"])
    )
    q = F.percentile_approx("valuenum", [0.25, 0.5, 0.75], accuracy)
    per_item = events.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return per_item.select(
        "itemid",
        "n_values",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
