"""How many persons two groups share, for very many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 16_384
"""Members of a group that are compared at least, unless it has fewer."""


def shared_members(members: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Pairs of groups with a common member: ``first``, ``second`` (the larger id), their sizes and ``n_both``.

    ``members`` has one row for each ``group`` and ``member``. Groups of less than twice ``sample`` members are compared whole and the
    numbers are exact. Of larger ones, members are drawn by a hash, with a chance halved until ``sample`` to twice as many are
    left. All groups use the same hash, so who is drawn for two groups is drawn for both, and the common ones, scaled up,
    estimate ``n_both`` with a standard error of at most ``1 / sqrt(sample)`` of the larger group.

    The number of rows compared depends on the number of groups, not on that of persons.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("halved", F.greatest(F.floor(F.log2(F.col("n") / sample)), F.lit(0)).cast("int"))
    # A member is drawn if the last ``halved`` bits of its hash are 0.
    chance = F.pow(F.lit(2.0), F.col("halved")).cast("long")
    drawn = members.join(sizes, "group").filter(F.pmod(F.xxhash64("member"), chance) == 0)
    one = drawn.select("member", F.col("group").alias("first"), F.col("n").alias("n_first"), F.col("halved").alias("_halved"))
    other = drawn.select("member", F.col("group").alias("second"), F.col("n").alias("n_second"), F.col("halved").alias("_other"))
    pairs = one.join(other, "member").filter(F.col("first") < F.col("second"))
    counted = pairs.groupBy("first", "second", "n_first", "n_second", F.greatest("_halved", "_other").alias("_rate")).agg(F.count(F.lit(1)).alias("_n"))
    estimate = F.least(F.col("_n") * F.pow(F.lit(2.0), F.col("_rate")), F.col("n_first"), F.col("n_second"))
    return counted.select("first", "second", "n_first", "n_second", estimate.cast("long").alias("n_both"))
