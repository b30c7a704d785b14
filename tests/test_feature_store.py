"""Features refreshed for changed persons only, and workspaces that go on where a run stopped."""

import pytest
from pyspark.sql import functions as F

from cohortforge.plans import omop
from cohortforge.plans.feature_store import FeatureStore
from cohortforge.staging import Workspace
from cohortforge.tables import Tables


def full(spark, folder, tables=None):
    tall = omop.OmopCohort(tables or Tables(spark, folder), Workspace.fresh(spark, "full"))
    index = tall.stage_patient_index().withColumnRenamed("person_id", "subject_id")
    held = tall.stage_tall_features().groupBy("subject_id", "feature_name").agg(F.max("feature_value").alias("feature_value"))
    return held.join(index, "subject_id").select("subject_id", "index_date", "is_target", "feature_name", "feature_value")


def same(a, b):
    return a.count() > 0 and a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_refresh_rebuilds_only_persons_with_changed_records(spark, sf0001):
    now = Tables(spark, sf0001)
    changing = F.col("person_id") % 5 == 0
    before = Tables(spark, sf0001, {"measurement": now["measurement"].where(~changing), "person": now["person"].where("person_id % 7 <> 0")})
    store = FeatureStore(spark, Workspace.fresh(spark, "store").root, buckets=8)
    everybody = store.refresh(before)
    assert same(store.long().drop("version"), full(spark, sf0001, before))
    n = store.refresh(now)
    assert 0 < n < everybody and same(store.long().drop("version"), full(spark, sf0001))
    rebuilt = store.rows().where("version = 2").select("person_id")
    measured = now["measurement"].where(changing).select("person_id")
    assert rebuilt.join(measured.union(now["person"].where("person_id % 7 = 0").select("person_id")), "person_id", "left_anti").count() == 0
    assert store.refresh(now) == 0
    # With nobody left, no bucket keeps its old rows.
    assert store.refresh(Tables(spark, sf0001, {n: now[n].limit(0) for n in ("person", "visit_occurrence", "condition_occurrence", "measurement")})) > 0
    assert store.rows().count() == 0


def test_finished_stages_are_reused_and_own_tables_removed(spark):
    first = Workspace(spark, Workspace.fresh(spark, "named").root)
    first.once("done", lambda: spark.range(3))
    with pytest.raises(ZeroDivisionError):
        first.once("failed", lambda: 1 / 0)
    again = Workspace(spark, first.root)
    assert again.once("done", lambda: spark.range(99)).count() == 3
    again.once("failed", lambda: spark.range(4))
    again.sub("part").write(spark.range(5), "inner")
    again.remove_made("part/inner")
    assert [again.is_finished(t) for t in ("done", "failed", "part/inner")] == [True, False, True]
    again.remove_made()
    assert again.is_finished("done") and not again.is_finished("part/inner")
