"""Comparing the coded-event cohort with the raw-extract cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..functions.keys import sample_key
from ..operators import cohort as cohort_ops
from ..operators.ranking import number_in_groups
from ..staging import Workspace
from ..tables import Tables
from . import omop, raw

COMPARISON_COLUMNS = [
    "cohort", "variable_role", "variable_name", "omop_concept_id", "data_type", "category_value",
    "metric_mean_or_count", "metric_sd_or_proportion",
]


def stack_profiles(omop_profile: DataFrame, raw_profile: DataFrame) -> DataFrame:
    """Both profiles under one schema, tagged ``omop`` and ``raw``; raw rows carry no concept id."""
    left = omop_profile.withColumn("cohort", F.lit("omop"))
    right = raw_profile.withColumn("cohort", F.lit("raw")).withColumn("omop_concept_id", F.lit(None).cast("bigint"))
    return left.select(*COMPARISON_COLUMNS).unionByName(right.select(*COMPARISON_COLUMNS))


def cohort_profile_comparison(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """The coded-event and raw-extract cohort profiles stacked for side-by-side reading."""
    return stack_profiles(omop.omop_cohort_profile(spark, source_dir, root), raw.raw_cohort_profile(spark, source_dir))


def pair_by_gender_and_age(coded: DataFrame, extracts: DataFrame, seed: int = 42, band: int = 5) -> DataFrame:
    """Pairs of a coded-event person and a raw-extract patient of the same gender and age band, nobody in two of them.

    Both sides have the columns ``id``, ``gender``, ``age`` and ``target``. In each cell (gender and band) both are put in a
    seeded random order and paired from the first on until one side runs out.
    """

    def in_order(side: DataFrame, id_col: str, target: str) -> DataFrame:
        cells = side.select(
            F.col("id").alias(id_col), "gender", (F.floor(F.col("age") / band) * band).cast("int").alias("age_from"),
            F.col("target").alias(target), sample_key(seed, "id").alias("_key"),
        )
        # The order is that of the keys; their first two digits cut a large cell into parts.
        return number_in_groups(cells, ["gender", "age_from"], F.substring("_key", 1, 2), ["_key", id_col], "_rank").drop("_key")

    pairs = in_order(coded, "person_id", "coded_target").join(in_order(extracts, "subject_id", "raw_target"), ["gender", "age_from", "_rank"])
    return pairs.select("person_id", "subject_id", "gender", "age_from", "coded_target", "raw_target")


def cross_cohort_matching(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, seed: int = 42) -> DataFrame:
    """Coded-event persons paired with raw-extract patients of the same gender and five-year age band.

    Comparing the paired persons leaves out differences that come from the cohorts' composition. Only the matrices' leading
    columns are needed, so no features are built.
    """
    t, ws = Tables(spark, source_dir), Workspace.fresh(spark, "cross-cohort")
    events = omop.OmopCohort(t, ws.sub("omop"), root)
    events.stage_patient_index()
    events.stage_target_labels()
    gender = F.when(F.col("gender") == "MALE", "M").when(F.col("gender") == "FEMALE", "F")
    coded = events.matrix_head().select(
        F.col("person_id").alias("id"), gender.alias("gender"), (F.year("index_date") - F.col("year_of_birth")).alias("age"), F.col("target_ecg_afib").alias("target")
    )
    extracts = raw.RawCohort(t, ws.sub("raw"), full_population=True)
    extracts.stage_cohort_index()
    patients = cohort_ops.apply_criteria(cohort_ops.attach_demographics(extracts.stage_target_labels(), t["patients"]))
    patients = patients.select(F.col("subject_id").alias("id"), "gender", "age", F.col("target_ecg_afib").alias("target"))
    sides = [side.filter(F.col("gender").isin("M", "F") & F.col("age").isNotNull()) for side in (coded, patients)]
    return pair_by_gender_and_age(*sides, seed)


def lab_shift(coded: DataFrame, extracts: DataFrame, lab_concepts: DataFrame) -> DataFrame:
    """Each lab item's values on both sides, and the standardised difference of their means.

    ``coded`` has one value per subject and ``measurement_concept_id``, ``extracts`` one per subject and ``itemid``. Of several
    concepts of an item a subject's largest value counts.
    """
    links = lab_concepts.filter(F.col("measurement_concept_id").isNotNull()).select("itemid", "measurement_concept_id").distinct()
    of_item = coded.join(links, "measurement_concept_id").groupBy("itemid", "subject_id").agg(F.max("feature_value").alias("feature_value"))

    def summary(values: DataFrame, side: str) -> DataFrame:
        v = F.col("feature_value")
        return values.groupBy("itemid").agg(F.count(v).alias(f"{side}_n"), F.mean(v).alias(f"{side}_mean"), F.stddev_samp(v).alias(f"{side}_sd"))

    both = links.select("itemid").distinct().join(summary(of_item, "coded"), "itemid", "left").join(summary(extracts, "raw"), "itemid", "left")
    spread = F.sqrt((F.col("coded_sd") * F.col("coded_sd") + F.col("raw_sd") * F.col("raw_sd")) / 2)
    return both.select(
        "itemid",
        F.coalesce("coded_n", F.lit(0)).alias("coded_n"), "coded_mean", "coded_sd",
        F.coalesce("raw_n", F.lit(0)).alias("raw_n"), "raw_mean", "raw_sd",
        F.try_divide(F.col("raw_mean") - F.col("coded_mean"), spread).alias("shift"),
    )


def lab_shift_between_sources(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """How far each lab's feature values lie apart between coded events and raw extracts.

    Units are ignored, as in the features themselves, so a large shift may mean another unit.
    """
    concepts = Tables(spark, source_dir)["lab_concept_map"]
    return lab_shift(omop.latest_measurements(spark, source_dir, root), raw.lab_latest_all_items(spark, source_dir), concepts)
