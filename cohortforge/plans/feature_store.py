"""Coded features that are rebuilt only for persons with new events.

Most persons have no new event from one day to the next. The store keeps one row for each person: index date, label, features,
and a digest of the records they were made of. A refresh compares digests, builds the features of the persons whose digest differs, and
rewrites only the buckets of persons in which these are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..staging import Workspace
from ..tables import Tables
from .omop import OmopCohort

BUCKETS = 64

RECORDS = {
    "person": ["person_id"],
    "visit_occurrence": ["person_id", "visit_start_date"],
    "condition_occurrence": ["person_id", "condition_concept_id", "condition_start_date"],
    "measurement": ["person_id", "measurement_concept_id", "measurement_date", "value_as_number"],
}
"""The columns that a person's features depend on."""

_ROW = "person_id long, index_date date, is_target int, features map<string,double>, digest string, version long"


def _summed(hashes: str = "_hash") -> list:
    """A count and a sum of hashes: repeated rows change it, their order does not."""
    return [F.count(F.lit(1)).cast("string"), F.sum(F.col(hashes).cast("decimal(38,0)")).cast("string")]


def record_digests(tables: Tables, root: int) -> DataFrame:
    """``person_id`` and a digest of all records and the vocabulary that the person's features are made of."""
    vocabulary = [tables["concept"].select(F.xxhash64("concept_id", "concept_name", "invalid_reason").alias("_hash")),
                  tables["concept_ancestor"].select(F.xxhash64("ancestor_concept_id", "descendant_concept_id").alias("_hash"))]
    release = "/".join(str(x) for table in vocabulary for x in table.agg(*_summed()).first())
    records = [tables[name].select("person_id", F.xxhash64(F.lit(name), *columns).alias("_hash")) for name, columns in RECORDS.items()]
    own = reduce(DataFrame.unionByName, records).filter(F.col("person_id").isNotNull()).groupBy("person_id")
    return own.agg(F.concat_ws("/", F.lit(str(root)), F.lit(release), *_summed()).alias("digest"))


class FeatureStore:
    """One row per person under ``root``, in ``buckets`` folders.

    ``buckets`` sets how much is rewritten for one changed person and belongs to the folder: choose it so that a bucket fills a task or
    two. One refresh may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, phenotype: int = AFIB_ROOT):
        self.spark, self.buckets, self.phenotype = spark, buckets, phenotype
        self.place = Workspace(spark, root)

    def _stored(self) -> DataFrame:
        # Replacing single buckets leaves no sign of success, but they appear only once all are written.
        if self.place.exists("rows"):
            return self.spark.read.schema(f"{_ROW}, bucket int").parquet(self.place.path("rows"))
        return self.spark.createDataFrame([], f"{_ROW}, bucket int")

    def rows(self) -> DataFrame:
        """``person_id``, ``index_date``, ``is_target``, ``features`` by name, and the ``version`` (refresh) that made the row."""
        return self._stored().filter(F.col("person_id").isNotNull()).drop("digest", "bucket")

    def long(self) -> DataFrame:
        """The features in long form, with each person's index date and label."""
        return self.rows().select(F.col("person_id").alias("subject_id"), "index_date", "is_target", F.explode("features").alias("feature_name", "feature_value"), "version")

    def _build(self, tables: Tables, persons: DataFrame, ws: Workspace) -> DataFrame:
        """The rows of ``persons``, made like those of everybody."""
        some = {name: tables[name].join(persons, "person_id", "left_semi") for name in RECORDS}
        given = {"concept": tables["concept"], "concept_ancestor": tables["concept_ancestor"], **some}
        cohort = OmopCohort(Tables(self.spark, tables.source_dir, given), ws, self.phenotype)
        index = cohort.stage_patient_index()
        # A person holds each feature once, so the array has no more entries than there are names.
        held = cohort.tall_plan(index).groupBy(F.col("subject_id").alias("person_id"), "feature_name").agg(F.max("feature_value").alias("value"))
        features = held.groupBy("person_id").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("feature_name", "value")))).alias("features"))
        return index.join(features, "person_id", "left")

    def refresh(self, tables: Tables) -> int:
        """Bring the store up to date with ``tables``; returns the number of persons whose row was built, changed or dropped."""
        ws = Workspace.fresh(self.spark, "refresh")
        stored = self._stored()
        version = (stored.agg(F.max("version")).first()[0] or 0) + 1
        new = ws.write(record_digests(tables, self.phenotype), "digests")
        old = stored.filter(F.col("person_id").isNotNull()).select("person_id", F.col("digest").alias("_old"))
        changed = new.join(old, "person_id", "full").filter(~F.col("digest").eqNullSafe(F.col("_old")))
        bucket = F.pmod(F.xxhash64("person_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        changed = ws.write(changed.select("person_id", "digest", bucket), "changed")
        n = changed.count()
        if n:
            touched = changed.select("bucket").distinct()
            built = self._build(tables, changed.select("person_id"), ws.sub("cohort")).join(changed, "person_id").withColumn("version", F.lit(version))
            kept = stored.filter(F.col("person_id").isNotNull()).join(touched, "bucket", "left_semi").join(changed.select("person_id"), "person_id", "left_anti")
            # A row without a person keeps a bucket whose persons are all gone from being left as it was.
            markers = touched.withColumn("version", F.lit(version))
            rows = kept.unionByName(built).unionByName(markers, allowMissingColumns=True)
            # Written aside first: the rows that stay are read from the folders that are then replaced.
            rows = ws.write(rows.select(*stored.columns), "rows")
            out = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
            out.parquet(self.place.path("rows"))
        ws.remove_made()
        return n
