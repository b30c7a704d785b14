"""Raw hospital extracts as coded events, so that both routes can run on the same patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..operators import vocabulary as vocab_ops
from ..operators.similar_names import most_similar
from ..staging import Workspace
from ..tables import Tables
from .omop import OmopCohort


def map_codes(d_icd_diagnoses: DataFrame, concept: DataFrame, ws: Workspace) -> DataFrame:
    """Each diagnosis code with the valid standard condition concept whose name is most similar to its title."""
    conditions = vocab_ops.valid_concepts(concept).filter((F.col("domain_id") == "Condition") & (F.col("standard_concept") == "S"))
    codes = d_icd_diagnoses.select("icd_code", "icd_version", F.col("long_title").alias("name"))
    found = most_similar(codes.select("name"), conditions.select(F.col("concept_id").alias("id"), F.col("concept_name").alias("name")), ws)
    matched = codes.join(found.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name")), "left")
    return matched.select("icd_code", "icd_version", F.col("id").alias("concept_id"), F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def icd_concept_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The condition concept that best matches each diagnosis code's title."""
    t = Tables(spark, source_dir)
    return map_codes(t["d_icd_diagnoses"], t["concept"], Workspace.fresh(spark, "code-mapping"))


def events_from_extracts(t: Tables, ws: Workspace) -> dict[str, DataFrame]:
    """Persons, visits, conditions and measurements made of the raw extracts, each written as a table.

    A patient's id becomes the person's. A diagnosis is dated by its admission and takes the concept of its code; a lab result
    gives one measurement for every concept of its item. Codes and items without a concept give none, and neither do
    diagnoses of unknown admissions. Repeated deliveries give one event.
    """
    stays = t["admissions"].select("subject_id", "hadm_id", F.col("admittime").cast("date").alias("visit_start_date")).dropDuplicates(["hadm_id"])
    visits = ws.write(stays.select(F.col("subject_id").alias("person_id"), F.col("hadm_id").alias("visit_occurrence_id"), "visit_start_date"), "visit_occurrence")
    codes = ws.write(map_codes(t["d_icd_diagnoses"], t["concept"], ws.sub("codes")).filter(F.col("concept_id").isNotNull()), "code_concepts")
    dates = visits.select(F.col("visit_occurrence_id").alias("hadm_id"), F.col("visit_start_date").alias("condition_start_date"))
    diagnoses = t["diagnoses_icd"].select("subject_id", "hadm_id", "icd_code", "icd_version").distinct()
    conditions = diagnoses.join(codes, ["icd_code", "icd_version"]).join(dates, "hadm_id").select(
        F.xxhash64("subject_id", "hadm_id", "icd_code", "icd_version").alias("condition_occurrence_id"),
        F.col("subject_id").alias("person_id"), F.col("concept_id").alias("condition_concept_id"), "condition_start_date"
    )
    items = t["lab_concept_map"].select("itemid", "measurement_concept_id").filter(F.col("measurement_concept_id").isNotNull()).distinct()
    labs = t["labevents"].select("labevent_id", "subject_id", "itemid", F.col("charttime").cast("date").alias("measurement_date"), "valuenum")
    # Results of items without a concept are left out before copies are looked for, which moves every row that is left.
    labs = labs.join(items, "itemid", "left_semi")
    # Copies are alike in the patient too; with it in the key they are dropped where the patient's other events lie.
    measurements = labs.dropDuplicates(["subject_id", "labevent_id"]).join(items, "itemid").select(
        F.col("subject_id").alias("person_id"), "measurement_concept_id", "measurement_date", F.col("valuenum").alias("value_as_number")
    )
    return {
        "person": t["patients"].select(F.col("subject_id").alias("person_id")),
        "visit_occurrence": visits,
        "condition_occurrence": ws.write(conditions, "condition_occurrence"),
        "measurement": ws.write(measurements, "measurement"),
    }


def coded_features_from_extracts(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """The coded-event route's index and features for the patients of the raw extracts, in long form."""
    ws = Workspace.fresh(spark, "extracts-as-events")
    t = Tables(spark, source_dir)
    cohort = OmopCohort(Tables(spark, source_dir, events_from_extracts(t, ws.sub("events"))), ws, root)
    index = cohort.stage_patient_index().withColumnRenamed("person_id", "subject_id")
    tall = cohort.tall_plan(cohort.patient_index()).groupBy("subject_id", "feature_name").agg(F.max("feature_value").alias("feature_value"))
    return tall.join(index, "subject_id").select("subject_id", "index_date", "is_target", "feature_name", "feature_value")
