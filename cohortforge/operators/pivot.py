"""From tall features to one row per person and one column per feature.

The tall table stays the primary product: it scales with the data, while the
wide matrix grows with the number of feature columns. Column discovery brings
only feature names to the Spark driver. A caller may set a width; a pivot beyond
it fails with a clear error instead of truncating. Names are pivoted through integer slots and renamed afterwards,
which keeps names that differ only in case, or that contain dots, apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_COLUMNS = 10000


class FeatureWidthError(ValueError):
    """Raised when a pivot would need more feature columns than allowed."""


def byte_order(names) -> list[str]:
    """Sort names by their UTF-8 bytes, the order Spark uses for strings."""
    return sorted(names, key=lambda s: s.encode("utf-8"))


def column_labels(names: list[str]) -> list[str]:
    """Column labels for ``names`` in order: a name equal to an earlier one up to case gets ``_1``, ``_2``…"""
    seen: dict[str, int] = {}
    taken: set[str] = set()
    labels = []
    for name in names:
        key = name.lower()
        k = seen.get(key, 0)
        label = name if k == 0 else f"{name}_{k}"
        while label.lower() in taken:
            k += 1
            label = f"{name}_{k}"
        seen[key] = k + 1
        taken.add(label.lower())
        labels.append(label)
    return labels


def discover_feature_names(tall: DataFrame, max_columns: int | None = None) -> list[str]:
    """Distinct non-null feature names in byte order; fails above ``max_columns`` if that is given."""
    distinct = tall.filter(F.col("feature_name").isNotNull()).select("feature_name").distinct()
    names = (distinct if max_columns is None else distinct.limit(max_columns + 1)).collect()
    if max_columns is not None and len(names) > max_columns:
        raise FeatureWidthError(
            f"more than {max_columns} distinct feature names; pass an explicit feature list "
            f"(see top_features_by_persons) or raise max_columns"
        )
    return byte_order(r[0] for r in names)


def check_width(names: list[str], max_columns: int = DEFAULT_MAX_COLUMNS) -> None:
    if len(names) > max_columns:
        raise FeatureWidthError(f"{len(names)} feature columns requested; the limit is {max_columns}")


def top_features_by_persons(tall: DataFrame, k: int = 100) -> list[str]:
    """The ``k`` feature names held by the most distinct persons, ties by name in byte order."""
    held = tall.filter(F.col("feature_name").isNotNull()).select("feature_name", "subject_id").distinct()
    ranked = held.groupBy("feature_name").agg(F.count(F.lit(1)).alias("_persons"))
    return [r[0] for r in ranked.orderBy(F.desc("_persons"), F.asc("feature_name")).limit(k).collect()]


def quoted(name: str) -> str:
    """A column name as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def feature_map(tall: DataFrame, names: list[str], key: str = "subject_id") -> DataFrame:
    """Per ``key``, its entries ``(_slot, _v)`` in slot order: position in ``names`` and largest value of that feature.

    Values are reduced to one per (key, slot) before they are gathered, so a
    key never has more entries than the feature list. The slot
    lookup is as long as that list, so it is broadcast.
    """
    spark = tall.sparkSession
    slots = spark.createDataFrame(list(enumerate(names)), "_slot int, feature_name string")
    per_slot = (
        tall.select(key, "feature_name", "feature_value")
        .join(F.broadcast(slots), "feature_name")
        .groupBy(key, "_slot")
        .agg(F.max("feature_value").alias("_v"))
    )
    return per_slot.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_slot", "_v"))).alias("_m"))


def label_table(spark: SparkSession, names: list[str], labels: list[str]) -> DataFrame:
    """Each feature's position, name and column label."""
    return spark.createDataFrame(list(zip(range(len(names)), names, labels)), "_slot int, feature_name string, label string")


def feature_objects(tall: DataFrame, names: list[str], labels: list[str], key: str = "subject_id") -> DataFrame:
    """Per ``key``, a JSON object (``_object``) with the largest value of each feature it has, under the feature's label."""
    columns = F.broadcast(label_table(tall.sparkSession, names, labels).drop("_slot"))
    largest = tall.select(key, "feature_name", "feature_value").groupBy(key, "feature_name").agg(F.max("feature_value").cast("double").alias("_v"))
    entries = F.collect_list(F.struct("label", "_v"))
    return largest.join(columns, "feature_name").groupBy(key).agg(F.to_json(F.map_from_entries(entries)).alias("_object"))


def joined_objects(first: Column, second: Column) -> Column:
    """One JSON object with the fields of both; neither may be empty, but ``second`` may be null."""
    both = F.concat(F.substr(first, F.lit(1), F.length(first) - 1), F.lit(","), F.substr(second, F.lit(2)))
    return F.coalesce(both, first).alias("value")


def no_entries() -> Column:
    return F.array().cast("array<struct<_slot:int,_v:double>>")


def dense_values(entries: Column, n: int) -> Column:
    """An array of ``n`` doubles with each entry's value in its slot and null elsewhere, built in one pass."""

    def nulls(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count.cast("int"))

    before = lambda i: F.when(i > 0, F.get(entries, i - 1)["_slot"]).otherwise(-1)
    filled = F.transform(entries, lambda e, i: F.concat(nulls(e["_slot"] - before(i) - 1), F.array(e["_v"].cast("double"))))
    rest = nulls(F.lit(n - 1) - F.coalesce(F.get(entries, F.size(entries) - 1)["_slot"], F.lit(-1)))
    return F.when(F.size(entries) > 0, F.flatten(F.concat(filled, F.array(rest)))).otherwise(nulls(F.lit(n)))


def expand_map(df: DataFrame, keep: list[str], labels: list[str], map_col: str = "_m") -> DataFrame:
    """``keep`` columns followed by one double column per slot, named by ``labels``.

    Each row's entries are first laid out once as a dense array, so the
    projection as wide as the feature list only indexes an array.
    """
    if not labels:
        return df.select(*[F.col(quoted(c)) for c in keep])
    n = len(labels)
    dense = df.select(
        *[F.col(quoted(c)) for c in keep],
        dense_values(F.coalesce(F.col(map_col), no_entries()), n).alias("_dense"),
    )
    exprs = [quoted(c) for c in keep]
    exprs += [f"_dense[{i}] AS {quoted(label)}" for i, label in enumerate(labels)]
    return dense.selectExpr(*exprs)


def pivot_features(
    tall: DataFrame,
    names: list[str],
    labels: list[str] | None = None,
    key: str = "subject_id",
) -> DataFrame:
    """One row per ``key`` with the largest ``feature_value`` of each listed name.

    Columns follow ``names`` in order and are called ``labels`` (default: the
    names). A listed name nobody has gives an all-null column; absence is
    never 0.
    """
    labels = labels or list(names)
    return expand_map(feature_map(tall, names, key), [key], labels)
