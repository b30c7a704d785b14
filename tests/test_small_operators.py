"""Demographic criteria and change-log replay, on rows made up for the test."""

from cohortforge.operators import cohort as cohort_ops
from cohortforge.staging import Workspace
from cohortforge.streaming.changelog import ChangelogTable


def test_default_criteria_drop_unknown_and_negative_ages(spark):
    matrix = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 0)], "subject_id bigint, target_ecg_afib int")
    patients = spark.createDataFrame(
        [(1, "F", 70), (2, "M", None), (3, "F", -1), (5, "M", 40)], "subject_id bigint, gender string, anchor_age int"
    )
    enriched = cohort_ops.attach_demographics(matrix, patients)
    assert enriched.columns == ["subject_id", "target_ecg_afib", "gender", "age"]
    assert sorted(tuple(r) for r in cohort_ops.apply_criteria(enriched).collect()) == [(1, 0, "F", 70)]
    rule = cohort_ops.age_and_gender_criteria(min_age=18, max_age=89, gender="M")
    assert cohort_ops.apply_criteria(enriched, rule).count() == 0


def test_replayed_batch_is_not_counted_twice(spark):
    ws = Workspace.fresh(spark, "changelog")
    log = ChangelogTable(spark, ws.path("log"), ["k"])
    log.write_batch(spark.createDataFrame([(1, 5), (2, 7)], "k int, v int"), 0)
    log.write_batch(spark.createDataFrame([(1, 3)], "k int, v int"), 1)
    log.write_batch(spark.createDataFrame([(1, 3)], "k int, v int"), 1)
    assert sorted(tuple(r) for r in log.current().collect()) == [(1, 3), (2, 7)]
    assert spark.read.parquet(ws.path("log")).count() == 3


def test_compacted_log_reads_the_same_and_keeps_updating(spark):
    ws = Workspace.fresh(spark, "changelog-compact")
    log = ChangelogTable(spark, ws.path("log"), ["k"])
    log.write_batch(spark.createDataFrame([(1, 5), (2, 7)], "k int, v int"), 0)
    log.write_batch(spark.createDataFrame([(1, 3)], "k int, v int"), 1)
    before = sorted(tuple(r) for r in log.current().collect())
    assert log.compact() == 1
    assert sorted(tuple(r) for r in log.current().collect()) == before
    log.write_batch(spark.createDataFrame([(2, 9), (3, 1)], "k int, v int"), 2)
    assert sorted(tuple(r) for r in log.current().collect()) == [(1, 3), (2, 9), (3, 1)]
