"""Features at every admission and visit: a plain search over made-up events, and agreement with the index-date routes."""

import random

from pyspark.sql import functions as F

from cohortforge.operators.timeline import carry_forward
from cohortforge.plans import history, omop, raw


def test_carry_forward_equals_a_plain_search(spark):
    rng = random.Random(4)
    day = lambda: f"2150-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}"
    events = [(rng.choice([1, 2, 3, None]), day(), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(400)]
    dates = [(rng.choice([1, 2, 3, 4, None]), day(), i) for i in range(200)] + [(1, None, 999)]
    expected = set()
    for key, date, i in dates:
        if key is not None and date is not None:
            before = [(t, v) for k, t, v in events if k == key and t <= date and v is not None]
            expected.add((key, date, i, *max(before, default=(None, None))))
    table = spark.createDataFrame(events, "k int, t string, v double").withColumn("t", F.to_date("t"))
    asked = spark.createDataFrame(dates, "k int, d string, i int").withColumn("d", F.to_date("d"))
    got = carry_forward(table, asked, ["k"], "t", "v", "d").select("k", F.col("d").cast("string"), "i", F.col("t").cast("string"), "v")
    assert {tuple(r) for r in got.collect()} == expected


def test_visits_are_swept_in_more_tasks_the_more_was_measured(spark, sf0001, monkeypatch):
    swept = []
    sweep = history.carry_forward
    monkeypatch.setattr(history, "carry_forward", lambda *args: swept.append(args[-1]) or sweep(*args))
    usual = history.visit_tall_features(spark, sf0001)
    monkeypatch.setattr(history, "MEASUREMENTS_PER_TASK", 50)
    spread = history.visit_tall_features(spark, sf0001)
    assert swept == [1 + spark.read.parquet(f"{sf0001}/measurement.parquet").count() // n for n in (50_000, 50)] and swept[1] > 8
    assert usual.count() > 0 and usual.exceptAll(spread).count() == 0 == spread.exceptAll(usual).count()


def test_latest_admission_has_the_row_of_the_raw_matrix(spark, odd_dir):
    every = history.admission_feature_matrix(spark, odd_dir)
    usual = raw.raw_feature_matrix_full(spark, odd_dir)
    latest = raw.latest_admission_all(spark, odd_dir).select("subject_id", F.col("index_visit_id").alias("hadm_id"), "index_date")
    at_index = every.join(latest, ["subject_id", "hadm_id", "index_date"]).select(*usual.columns)
    assert usual.count() > 0 and usual.exceptAll(at_index).count() == 0 == at_index.exceptAll(usual).count()


def test_last_visit_of_controls_has_their_tall_features(spark, sf0001):
    every = history.visit_tall_features(spark, sf0001)
    controls = omop.control_index(spark, sf0001).select("person_id", "index_date")
    at_index = every.join(controls, ["person_id", "index_date"]).select("person_id", "feature_name", "feature_value").distinct()
    usual = omop.tall_features(spark, sf0001).withColumnRenamed("subject_id", "person_id").join(controls, "person_id", "left_semi")
    usual = usual.groupBy("person_id", "feature_name").agg(F.max("feature_value").alias("feature_value"))
    assert usual.count() > 0 and usual.exceptAll(at_index).count() == 0 == at_index.exceptAll(usual).count()
