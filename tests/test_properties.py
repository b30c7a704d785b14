"""Laws that must hold on any data: no look-ahead, no target leakage, one row per person."""

import datetime as dt

from pyspark.sql import functions as F

from cohortforge import AFIB_ROOT
from cohortforge.operators import cohort as cohort_ops
from cohortforge.operators import features as feature_ops
from cohortforge.operators import vocabulary as vocab_ops
from cohortforge.plans.omop import OmopCohort
from cohortforge.staging import Workspace
from cohortforge.tables import Tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_events_after_index_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    c = OmopCohort(t)
    index = c.index_plan().cache()
    base = _sorted(c.latest_measurements(index))
    late = (
        t["measurement"].join(index.filter(F.col("index_date").isNotNull()), "person_id")
        .withColumn("measurement_date", F.date_add("index_date", 1))
        .withColumn("value_as_number", F.lit(1e9))
        .select(*t["measurement"].columns)
    )
    with_late = t["measurement"].unionByName(late)
    assert _sorted(feature_ops.latest_measurements(with_late, t["concept"], index)) == base
    index.unpersist()


def test_no_target_code_becomes_a_feature(spark, sf001):
    t = Tables(spark, sf001)
    c = OmopCohort(t)
    features = c.condition_features(c.index_plan())
    target_names = (
        vocab_ops.descendant_ids(t["concept_ancestor"], AFIB_ROOT)
        .join(t["concept"], "concept_id")
        .select(F.concat(F.lit("condition_"), "concept_name").alias("feature_name"))
    )
    non_target_names = (
        t["concept"].join(vocab_ops.descendant_ids(t["concept_ancestor"], AFIB_ROOT), "concept_id", "left_anti")
        .select(F.concat(F.lit("condition_"), "concept_name").alias("feature_name"))
    )
    leaked = features.join(target_names, "feature_name", "left_semi").join(non_target_names, "feature_name", "left_anti")
    assert leaked.count() == 0


def test_matrix_has_one_row_per_indexed_person(spark, sf001):
    c = OmopCohort(Tables(spark, sf001), Workspace.fresh(spark, "one-row"))
    m = c.run()
    assert m.count() == m.select("person_id").distinct().count()
    in_person = c.patient_index().join(Tables(spark, sf001)["person"], "person_id", "left_semi").count()
    assert m.count() == in_person


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    index = OmopCohort(t).index_plan()
    a = _sorted(feature_ops.latest_measurements(t["measurement"], t["concept"], index))
    shuffled = t["measurement"].repartition(13, "measurement_id")
    b = _sorted(feature_ops.latest_measurements(shuffled, t["concept"], index))
    assert a == b


def test_reconciliation_law(spark, odd_dir):
    from cohortforge.plans.omop import case_reconciliation

    t = Tables(spark, odd_dir)
    row = case_reconciliation(spark, odd_dir).first()
    cases = OmopCohort(t).cases()
    missing = cases.join(t["person"], "person_id", "left_anti").count()
    assert row.cases_in_index == row.cases_in_labels
    assert row.cases_in_matrix == row.cases_in_index - missing


def test_controls_without_visits_keep_null_index(spark):
    person = spark.createDataFrame([(1,), (2,)], "person_id bigint")
    visits = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "person_id bigint, visit_start_date date")
    cases = spark.createDataFrame([], "person_id bigint, index_date date, is_target int")
    rows = _sorted(cohort_ops.control_index(person, visits, cases))
    assert rows == [(1, dt.date(2020, 1, 1), 0), (2, None, 0)]
