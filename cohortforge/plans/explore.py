"""Jobs that help to choose features and to judge a phenotype's definition before a study is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..operators import cohort as cohort_ops
from ..operators import features as feature_ops
from ..operators import vocabulary as vocab_ops
from ..operators.selection import percentiles, total_before
from ..staging import Workspace
from ..tables import Tables
from .omop import OmopCohort


def first_admission_lab_density(spark: SparkSession, source_dir: str, days: int = 2) -> DataFrame:
    """How often each measurement is taken from the first visit up to ``days`` later, by unit, and how its values lie."""
    t = Tables(spark, source_dir)
    visits = cohort_ops.first_visit(t["visit_occurrence"])
    near = feature_ops.events_after_anchor(
        t["measurement"].select("person_id", "measurement_concept_id", "unit_concept_id", "measurement_date", "value_as_number"),
        visits, "measurement_date", "first_adm_date", days,
    )
    value = F.col("value_as_number")
    density = near.groupBy("measurement_concept_id", "unit_concept_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("person_id").alias("n_persons"),
        F.count(value).alias("n_values"),
        F.mean(value).alias("mean"), F.min(value).alias("minimum"), F.max(value).alias("maximum"),
    )
    groups = ["measurement_concept_id", "unit_concept_id"]
    middle = percentiles(near, groups, "value_as_number", {"median": 0.5}, Workspace.fresh(spark, "lab-density")).withColumnsRenamed({c: f"_{c}" for c in groups})
    density = density.join(middle, (F.col(groups[0]) == F.col(f"_{groups[0]}")) & F.col(groups[1]).eqNullSafe(F.col(f"_{groups[1]}")), "left")
    named = vocab_ops.decode_concepts(density, t["concept"], "measurement_concept_id", "measurement_name", required=True, valid_only=False)
    return named.select(
        "measurement_concept_id", "unit_concept_id", "measurement_name", "n_rows", "n_persons", "n_values",
        (F.col("n_persons") / F.lit(visits.count())).alias("person_share"), "mean", "minimum", "median", "maximum",
    )


def phenotype_definition_agreement(
    spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, phrase: str = "atrial fibrillation"
) -> DataFrame:
    """Each person's first diagnosis by concept hierarchy and by the concept's name, for those who have either."""
    t = Tables(spark, source_dir)
    by_hierarchy = vocab_ops.phenotype_concept_set(t["concept"], t["concept_ancestor"], root).select("concept_id", F.lit("hierarchy").alias("by"))
    by_text = t["concept"].filter(F.lower("concept_name").contains(phrase.lower())).select("concept_id", F.lit("text").alias("by"))
    definitions = by_hierarchy.union(by_text).withColumnRenamed("concept_id", "condition_concept_id")
    events = t["condition_occurrence"].select("person_id", "condition_concept_id", "condition_start_date").join(definitions, "condition_concept_id")
    first = lambda by: F.min(F.when(F.col("by") == by, F.col("condition_start_date"))).alias(f"{by}_date")
    return events.groupBy("person_id").agg(first("hierarchy"), first("text"))


def feature_label_association(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """How well each feature separates cases from controls: shares of holders, and the AUC of its values among holders.

    Values are counted per feature before they are put in order, and a feature with very many values is ordered in parts.
    """
    c = OmopCohort(Tables(spark, source_dir), Workspace.fresh(spark, "feature-association"), root)
    c.stage_patient_index()
    c.stage_target_labels()
    head = c.matrix_head().select("person_id", F.col("target_ecg_afib").alias("is_case"))
    cases, persons = head.agg(F.coalesce(F.sum("is_case"), F.lit(0)), F.count(F.lit(1))).first()
    held = c.stage_tall_features().groupBy(F.col("subject_id").alias("person_id"), "feature_name").agg(F.max("feature_value").alias("value"))
    counted = held.join(head, "person_id").groupBy("feature_name", "value").agg(F.sum("is_case").alias("cases"), F.sum(1 - F.col("is_case")).alias("controls"))
    won = F.sum(F.col("cases") * (F.col("below") + F.col("controls") / 2))
    summed = total_before(counted, "feature_name", "value", "controls", "below").groupBy("feature_name").agg(F.sum("cases").alias("cases_with"), F.sum("controls").alias("controls_with"), won.alias("won"))
    share = lambda n, of: F.try_divide(F.col(n).cast("double"), F.lit(float(of)))
    return summed.select(
        "feature_name", "cases_with", "controls_with", share("cases_with", cases).alias("case_share"), share("controls_with", persons - cases).alias("control_share"),
        F.try_divide(F.col("won"), (F.col("cases_with") * F.col("controls_with")).cast("double")).alias("auc"),
    )


def lab_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and outer percentiles of every lab item's numeric results, each result counted once."""
    labs = Tables(spark, source_dir)["labevents"].filter(F.col("valuenum").isNotNull()).select("labevent_id", "itemid", "valuenum").distinct()
    shares = {"p01": 0.01, "p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    return percentiles(labs, ["itemid"], "valuenum", shares, Workspace.fresh(spark, "lab-percentiles"))
