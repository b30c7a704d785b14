"""Labs kept current while admissions move the index date."""

from pyspark.sql import functions as F

from cohortforge.operators.features import LAB_PANEL
from cohortforge.plans.raw import RawCohort
from cohortforge.staging import Workspace
from cohortforge.streaming.moving_index import panel_and_admissions, streaming_current_labs
from cohortforge.tables import Tables


def batch(spark, folder):
    cohort = RawCohort(Tables(spark, folder), Workspace.fresh(spark, "batch"), full_population=True)
    index = cohort.stage_cohort_index()
    return cohort.stage_tall_features().join(index, "subject_id").select("subject_id", "index_visit_id", "index_date", "feature_name", "feature_value")


def same(a, b):
    return a.count() > 0 and a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_stream_equals_the_batch_route(spark, odd_dir):
    assert same(streaming_current_labs(spark, odd_dir), batch(spark, odd_dir))


def test_an_admission_is_one_event_however_many_labs_the_panel_has(spark, sf0001):
    t = Tables(spark, sf0001)
    events = panel_and_admissions(t["labevents"], t["admissions"], LAB_PANEL)
    assert events.where("hadm_id != 0").count() == t["admissions"].count() > 0


def test_results_follow_admissions_that_arrive_in_any_order(spark, sf0001):
    """Each file is a batch of its own, and the files hold neither labs nor admissions in order of time."""
    ws = Workspace.fresh(spark, "late")
    for name in ("patients", "labevents", "admissions"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(1 if name == "patients" else 6, F.hash(*table.columns)).write.parquet(ws.path(f"{name}.parquet"))
    stream = ws.sub("stream")
    assert same(streaming_current_labs(spark, ws.root, workspace=stream, max_files_per_trigger=1), batch(spark, ws.root))
    log = spark.read.parquet(stream.path("current_labs"))
    assert log.select("batch_id").distinct().count() > 3 and log.where("feature_value is null").count() > 0
    # A restart from the checkpoint, with an admission years later, takes every lab of the patient back.
    patient = log.where("feature_value is not null").first().subject_id
    last = spark.read.parquet(ws.path("admissions.parquet")).where(F.col("subject_id") == patient).limit(1)
    moved = last.withColumn("admittime", F.expr("timestamp_ntz'2190-01-01 00:00:00'")).withColumn("hadm_id", F.lit(1).cast("long"))
    moved.write.mode("append").parquet(ws.path("admissions.parquet"))
    now = streaming_current_labs(spark, ws.root, workspace=stream, max_files_per_trigger=1)
    assert now.where(F.col("subject_id") == patient).count() == 0 and same(now, batch(spark, ws.root))
