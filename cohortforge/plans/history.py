"""Training rows for every admission or visit of a patient, not only for one index date.

A model that is to warn at each admission must be trained on each, with what was known then. The rows at the usual index date
are the same as those of the other routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..functions.keys import days_before
from ..operators import features as feature_ops
from ..operators import vocabulary as vocab_ops
from ..operators.features import LAB_PANEL, panel_name
from ..operators.pivot import byte_order
from ..operators.timeline import carry_forward
from ..tables import Tables
from .raw import DEFAULT_PHRASE

MEASUREMENTS_PER_TASK = 50_000
"""Each is carried to the visits after it, so a task sorts several times as many rows."""


def admission_dates(admissions: DataFrame) -> DataFrame:
    """Each admission once, as ``(subject_id, hadm_id, index_date)``."""
    return admissions.select("subject_id", "hadm_id", F.col("admittime").alias("index_date")).distinct()


def labs_at_admissions(labevents: DataFrame, admissions: DataFrame, panel: dict[int, str] = LAB_PANEL, days: int = 180) -> DataFrame:
    """The latest numeric result of each panel lab in the ``days`` up to every admission, in long form."""
    labs = labevents.filter(F.col("valuenum").isNotNull() & F.col("itemid").isin(list(panel))).select("subject_id", "itemid", "charttime", "valuenum")
    items = F.array(*[F.lit(item).cast("bigint") for item in panel])
    dates = admission_dates(admissions).withColumn("itemid", F.explode(items))
    latest = carry_forward(labs, dates, ["subject_id", "itemid"], "charttime", "valuenum", "index_date")
    return latest.filter(F.col("charttime") >= days_before("index_date", days)).select(
        "subject_id", "hadm_id", "index_date", panel_name("itemid", panel).alias("feature_name"), F.col("valuenum").alias("feature_value")
    )


def labels_at_admissions(diagnoses_icd: DataFrame, admissions: DataFrame, codes: DataFrame) -> DataFrame:
    """1 for every admission by which the patient has had one with a diagnosis of ``codes``, itself included, else 0."""
    diagnosed = diagnoses_icd.join(codes.select("icd_code", "icd_version"), ["icd_code", "icd_version"], "left_semi").select("subject_id", "hadm_id").distinct()
    begun = admissions.select("hadm_id", "admittime").distinct()
    first = diagnosed.join(begun, "hadm_id").groupBy("subject_id").agg(F.min("admittime").alias("_first"))
    return admission_dates(admissions).join(first, "subject_id", "left").select(
        "subject_id", "hadm_id", "index_date", F.coalesce((F.col("_first") <= F.col("index_date")).cast("int"), F.lit(0)).alias("target_ecg_afib")
    )


def admission_tall_features(spark: SparkSession, source_dir: str, days: int = 180) -> DataFrame:
    """Panel labs as they stood at every admission of every patient."""
    t = Tables(spark, source_dir)
    return labs_at_admissions(t["labevents"], t["admissions"], days=days)


def admission_feature_matrix(spark: SparkSession, source_dir: str, phrase: str = DEFAULT_PHRASE, days: int = 180) -> DataFrame:
    """One row for every admission: the label as known then, and one column per panel lab."""
    t = Tables(spark, source_dir)
    labels = labels_at_admissions(t["diagnoses_icd"], t["admissions"], vocab_ops.codes_by_title(t["d_icd_diagnoses"], phrase))
    names = byte_order(set(LAB_PANEL.values()))
    key = ["subject_id", "hadm_id", "index_date"]
    labs = labs_at_admissions(t["labevents"], t["admissions"], days=days)
    wide = labs.groupBy(*key).agg(*[F.max(F.when(F.col("feature_name") == name, F.col("feature_value"))).alias(name) for name in names])
    return labels.join(wide, key, "left")


def visit_tall_features(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Conditions and latest measurements of every person as known at each of their visits, without the phenotype's own codes.

    Features are those of the coded-event route. One row for each visit and feature name; of several concepts with one name the
    largest value counts.
    """
    t = Tables(spark, source_dir)
    visits = t["visit_occurrence"].select("person_id", "visit_occurrence_id", F.col("visit_start_date").alias("index_date")).distinct()

    first = t["condition_occurrence"].groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("since"))
    first = feature_ops.exclude_target_events(first, t["concept_ancestor"], root)
    first = vocab_ops.decode_concepts(first, t["concept"], "condition_concept_id", "name", required=True, valid_only=True)
    # Concepts with one name are put together before the visits multiply them.
    first = first.groupBy("person_id", "name").agg(F.min("since").alias("since"))
    conditions = visits.join(first, "person_id").filter(F.col("since") <= F.col("index_date")).select(
        *visits.columns, F.concat(F.lit("condition_"), "name").alias("feature_name"), F.lit(1.0).alias("feature_value")
    )

    values = t["measurement"].select("person_id", "measurement_concept_id", "measurement_date", "value_as_number").filter(F.col("value_as_number").isNotNull())
    values = values.join(vocab_ops.valid_concepts(t["concept"]).select(F.col("concept_id").alias("measurement_concept_id")), "measurement_concept_id", "left_semi")
    # A person is asked only for what was ever measured on them.
    dates = visits.join(values.select("person_id", "measurement_concept_id").distinct(), "person_id")
    tasks = 1 + t["measurement"].count() // MEASUREMENTS_PER_TASK
    latest = carry_forward(values, dates, ["person_id", "measurement_concept_id"], "measurement_date", "value_as_number", "index_date", tasks)
    latest = latest.filter(F.col("value_as_number").isNotNull())
    named = vocab_ops.decode_concepts(latest, t["concept"], "measurement_concept_id", "name", required=True, valid_only=True)
    measurements = named.select(*visits.columns, F.concat(F.lit("measurement_"), "name").alias("feature_name"), F.col("value_as_number").alias("feature_value"))
    return conditions.unionByName(measurements.groupBy(*visits.columns, "feature_name").agg(F.max("feature_value").alias("feature_value")))
