"""Streaming versions of the incremental jobs.

Each job reads one source table as a stream with a declared schema, joins it
to static stage tables written beforehand (so the static side is read, not
recomputed, in every micro-batch), keeps its state in the checkpoint and
writes a result table that a restart from the checkpoint completes without
losing or repeating a record. No watermark is set: the contracts keep late
rows, so state holds one entry per key, which is what the result holds too.

The ``*_updates`` functions build the streaming DataFrames and work on any
source; the ``streaming_*`` jobs take ``(spark, source_dir)``, stream the
folder's table, and return the finished result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT, schemas
from ..operators import cohort as cohort_ops
from ..operators import vocabulary as vocab_ops
from ..operators.features import LAB_PANEL, panel_name
from ..functions.keys import within_lookback
from ..plans.omop import OmopCohort
from ..plans.raw import RawCohort
from ..staging import Workspace
from ..tables import Tables
from .changelog import ChangelogTable, run_append_stream, run_update_stream


def table_stream(
    spark: SparkSession, source_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``source_dir`` with a declared schema.

    The table may be a folder ``<name>.parquet`` of part files or single files
    whose names start with ``name``. Files that appear there later are new
    input for the same checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


# --- streaming DataFrames ----------------------------------------------------


def case_index_updates(conditions: DataFrame, concept_set: DataFrame) -> DataFrame:
    """Earliest phenotype diagnosis per person over a condition stream."""
    ids = concept_set.select(F.col("concept_id").alias("condition_concept_id"))
    events = conditions.join(ids, "condition_concept_id")
    return events.groupBy("person_id").agg(F.min("condition_start_date").alias("index_date"))


def latest_lab_updates(labs: DataFrame) -> DataFrame:
    """Latest numeric result per (subject, item) over a lab stream: later charttime, then larger value."""
    numeric = labs.filter(F.col("valuenum").isNotNull())
    return numeric.groupBy("subject_id", "itemid").agg(F.max(F.struct("charttime", "valuenum")).alias("_last"))


def latest_measurement_updates(measurements: DataFrame, patient_index: DataFrame, names: DataFrame) -> DataFrame:
    """Latest value per (person, valid concept) up to the index date over a measurement stream.

    ``names`` is ``(measurement_concept_id, concept_name)`` of valid concepts.
    """
    idx = patient_index.filter(F.col("index_date").isNotNull()).select("person_id", "index_date")
    history = (
        measurements.filter(F.col("value_as_number").isNotNull())
        .join(idx, "person_id")
        .filter(F.col("measurement_date") <= F.col("index_date"))
        .join(names, "measurement_concept_id")
    )
    return history.groupBy("person_id", "measurement_concept_id", "concept_name").agg(
        F.max(F.struct("measurement_date", "value_as_number")).alias("_last")
    )


def panel_lab_updates(labs: DataFrame, cohort_index: DataFrame, panel: dict[int, str], days: int) -> DataFrame:
    """Latest panel result per (subject, item) inside the lookback over a lab stream."""
    window = (
        labs.filter(F.col("valuenum").isNotNull() & F.col("itemid").isin(list(panel)))
        .join(cohort_index.select("subject_id", "index_date"), "subject_id")
        .filter(within_lookback("charttime", "index_date", days))
    )
    return window.groupBy("subject_id", "itemid").agg(F.max(F.struct("charttime", "valuenum")).alias("_last"))


def positive_subject_updates(
    diagnoses: DataFrame, codes: DataFrame, admissions: DataFrame, cohort_index: DataFrame
) -> DataFrame:
    """Distinct cohort subjects with a qualifying diagnosis over a diagnosis stream."""
    matched = diagnoses.join(codes.select("icd_code", "icd_version").distinct(), ["icd_code", "icd_version"])
    with_index = matched.join(cohort_index.select("subject_id", "index_date"), "subject_id")
    adm = admissions.select("hadm_id", "admittime").distinct()
    qualified = with_index.join(adm, "hadm_id").filter(F.col("admittime") <= F.col("index_date"))
    return qualified.select("subject_id").dropDuplicates(["subject_id"])


# --- jobs: (spark, source_dir) -> DataFrame ----------------------------------


def streaming_case_index(
    spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, workspace: Workspace | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each person's earliest valid phenotype diagnosis, kept current over a condition stream."""
    ws = workspace or Workspace.fresh(spark, "stream-case-index")
    t = Tables(spark, source_dir)
    concept_set = ws.write(vocab_ops.phenotype_concept_set(t["concept"], t["concept_ancestor"], root), "concept_set")
    stream = table_stream(spark, source_dir, "condition_occurrence", schemas.CONDITION_OCCURRENCE, max_files_per_trigger)
    sink = ChangelogTable(spark, ws.path("case_index"), ["person_id"])
    run_update_stream(case_index_updates(stream, concept_set), sink, ws.path("checkpoint"))
    return sink.current().select("person_id", "index_date", F.lit(1).alias("is_target"))


def streaming_latest_labs(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest numeric result per patient and lab item, kept current over the lab stream."""
    ws = workspace or Workspace.fresh(spark, "stream-latest-labs")
    stream = table_stream(spark, source_dir, "labevents", schemas.LABEVENTS, max_files_per_trigger)
    sink = ChangelogTable(spark, ws.path("latest_labs"), ["subject_id", "itemid"])
    run_update_stream(latest_lab_updates(stream), sink, ws.path("checkpoint"))
    return sink.current().select(
        "subject_id", "itemid", F.col("_last.charttime").alias("charttime"), F.col("_last.valuenum").alias("valuenum")
    )


def streaming_lab_dedup_ingest(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lab stream ingested into a table holding each lab event once."""
    ws = workspace or Workspace.fresh(spark, "stream-lab-ingest")
    stream = table_stream(spark, source_dir, "labevents", schemas.LABEVENTS, max_files_per_trigger)
    run_append_stream(stream.dropDuplicates(["labevent_id"]), ws.path("labevents"), ws.path("checkpoint"))
    return spark.read.schema(schemas.LABEVENTS).parquet(ws.path("labevents"))


def streaming_latest_measurements(
    spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, workspace: Workspace | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest measurement value per person and valid concept up to the index date, over a stream."""
    ws = workspace or Workspace.fresh(spark, "stream-latest-measurements")
    t = Tables(spark, source_dir)
    cohort = OmopCohort(t, ws.sub("cohort"), root)
    index = cohort.stage_patient_index()
    names = ws.write(
        vocab_ops.valid_concepts(t["concept"]).select(
            F.col("concept_id").alias("measurement_concept_id"), "concept_name"
        ),
        "measurement_names",
    )
    stream = table_stream(spark, source_dir, "measurement", schemas.MEASUREMENT, max_files_per_trigger)
    sink = ChangelogTable(spark, ws.path("latest_measurements"), ["person_id", "measurement_concept_id"])
    run_update_stream(latest_measurement_updates(stream, index, names), sink, ws.path("checkpoint"))
    return sink.current().select(
        F.col("person_id").alias("subject_id"),
        "measurement_concept_id",
        F.concat(F.lit("measurement_"), F.col("concept_name")).alias("feature_name"),
        F.col("_last.value_as_number").alias("feature_value"),
    )


def streaming_raw_tall_features(
    spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42, days: int = 180,
    panel: dict[int, str] = LAB_PANEL, workspace: Workspace | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest panel lab per raw cohort member inside the lookback, kept current over the lab stream."""
    ws = workspace or Workspace.fresh(spark, "stream-raw-tall")
    cohort = RawCohort(Tables(spark, source_dir), ws.sub("cohort"), n=n, seed=seed, panel=panel, days=days)
    index = cohort.stage_cohort_index()
    stream = table_stream(spark, source_dir, "labevents", schemas.LABEVENTS, max_files_per_trigger)
    sink = ChangelogTable(spark, ws.path("raw_tall_features"), ["subject_id", "itemid"])
    run_update_stream(panel_lab_updates(stream, index, panel, days), sink, ws.path("checkpoint"))
    return sink.current().select(
        "subject_id", panel_name("itemid", panel).alias("feature_name"), F.col("_last.valuenum").alias("feature_value")
    )


def streaming_raw_target_labels(
    spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42, phrase: str = "atrial fibrillation",
    workspace: Workspace | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw cohort labels that turn to 1 as qualifying diagnoses arrive on the stream."""
    ws = workspace or Workspace.fresh(spark, "stream-raw-labels")
    t = Tables(spark, source_dir)
    cohort = RawCohort(t, ws.sub("cohort"), n=n, seed=seed, phrase=phrase)
    index = cohort.stage_cohort_index()
    codes = ws.write(cohort.codes(), "codes")
    admissions = ws.write(t["admissions"].select("hadm_id", "admittime").distinct(), "admissions")
    stream = table_stream(spark, source_dir, "diagnoses_icd", schemas.DIAGNOSES_ICD, max_files_per_trigger)
    run_append_stream(
        positive_subject_updates(stream, codes, admissions, index), ws.path("positives"), ws.path("checkpoint")
    )
    positives = spark.read.schema("subject_id bigint").parquet(ws.path("positives"))
    return cohort_ops.flag_cohort(index, positives)
