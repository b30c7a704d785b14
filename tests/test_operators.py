"""Pivot naming and width limits, sketches, sampling and the hierarchy closure."""

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import cohort as cohort_ops
from cohortforge.operators import hierarchy, pivot, sketches
from cohortforge.staging import Workspace
from cohortforge.tables import Tables


def test_pivot_names_are_byte_ordered_and_case_collisions_suffixed(spark):
    tall = spark.createDataFrame(
        [(1, "b", 1.0), (1, "B", 2.0), (2, "a.x", 3.0), (2, "b", 5.0), (2, "b", 4.0), (3, None, 9.0)],
        "subject_id bigint, feature_name string, feature_value double",
    )
    names = pivot.discover_feature_names(tall)
    assert names == ["B", "a.x", "b"]
    labels = pivot.column_labels(names)
    assert labels == ["B", "a.x", "b_1"]
    wide = pivot.pivot_features(tall, names, labels)
    assert wide.columns == ["subject_id", "B", "a.x", "b_1"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 2.0, None, 1.0), (2, None, 3.0, 5.0)]


def test_pivot_width_limit_fails_clearly(spark):
    tall = spark.createDataFrame([(1, f"f{i}", 1.0) for i in range(5)], "subject_id bigint, feature_name string, feature_value double")
    with pytest.raises(pivot.FeatureWidthError):
        pivot.discover_feature_names(tall, max_columns=4)
    with pytest.raises(pivot.FeatureWidthError):
        pivot.check_width([f"f{i}" for i in range(5)], max_columns=4)


def test_selected_pivot_keeps_list_order_and_empty_columns(spark):
    tall = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], "subject_id bigint, feature_name string, feature_value double")
    wide = pivot.pivot_features(tall, ["y", "nobody", "x"])
    assert wide.columns == ["subject_id", "y", "nobody", "x"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, None, None, 1.0), (2, 2.0, None, None)]


def test_top_features_by_persons_ties_by_name(spark):
    tall = spark.createDataFrame(
        [(1, "b", 1.0), (2, "b", 1.0), (1, "a", 1.0), (2, "a", 1.0), (1, "c", 1.0), (1, "c", 1.0)],
        "subject_id bigint, feature_name string, feature_value double",
    )
    assert pivot.top_features_by_persons(tall, 2) == ["a", "b"]


def test_feature_coverage_is_exact_for_small_counts(spark, sf001):
    from cohortforge.plans.omop import OmopCohort

    c = OmopCohort(Tables(spark, sf001))
    tall = c.tall_plan(c.index_plan()).cache()
    got = {r.feature_name: (r.n_rows, r.n_persons) for r in sketches.feature_coverage(tall).collect()}
    exact = defaultdict(lambda: [0, set()])
    for r in tall.collect():
        if r.feature_name is not None:
            exact[r.feature_name][0] += 1
            exact[r.feature_name][1].add(r.subject_id)
    assert got == {k: (v[0], len(v[1])) for k, v in exact.items()}
    tall.unpersist()


def test_feature_coverage_large_counts_within_five_percent(spark):
    rows = spark.range(0, 60000).select(
        (F.col("id") % 3).cast("string").alias("feature_name"), F.floor(F.col("id") / 2).cast("bigint").alias("subject_id"),
        F.lit(1.0).alias("feature_value"),
    )
    got = {r.feature_name: r for r in sketches.feature_coverage(rows).collect()}
    exact = {r.feature_name: r[1] for r in rows.groupBy("feature_name").agg(F.countDistinct("subject_id")).collect()}
    for name, r in got.items():
        assert abs(r.n_persons - exact[name]) <= 0.05 * exact[name]
        assert 1 <= r.n_persons <= r.n_rows


def test_lab_quantiles_ranks_within_tolerance(spark, sf001):
    labs = Tables(spark, sf001)["labevents"]
    got = {r.itemid: r for r in sketches.lab_quantiles(labs).collect()}
    values = defaultdict(dict)
    for r in labs.filter(F.col("valuenum").isNotNull()).select("itemid", "labevent_id", "valuenum").collect():
        values[r.itemid][r.labevent_id] = r.valuenum
    assert set(got) == set(values)
    for item, by_id in values.items():
        vals = sorted(by_id.values())
        n = len(vals)
        r = got[item]
        assert r.n_values == n
        assert vals[0] <= r.p25 <= r.p50 <= r.p75 <= vals[-1]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_patients_matches_brute_force(spark, sf001):
    patients = Tables(spark, sf001)["patients"]
    ids = [r.subject_id for r in patients.select("subject_id").collect()]
    ranked = sorted(ids, key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))
    for n in (0, 1, 37, len(ids), len(ids) + 5):
        got = sorted(r.subject_id for r in cohort_ops.sample_patients(patients, n, 7).collect())
        assert got == sorted(ranked[:n])


def test_closure_from_links_matches_brute_force(spark):
    links = [(1, 2), (2, 3), (1, 3), (3, 4), (5, 4), (4, 6)]
    ca = spark.createDataFrame(
        [(a, d, 1, 1) for a, d in links] + [(1, 1, 0, 0), (6, 6, 0, 0), (1, 3, 2, 2)],
        "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, max_levels_of_separation int",
    )
    ws = Workspace.fresh(spark, "closure-test")
    got = sorted(tuple(r) for r in hierarchy.closure_from_links(hierarchy.direct_links(ca), hierarchy.self_links(ca), ws).collect())
    child = defaultdict(set)
    for a, d in links:
        child[a].add(d)
    paths = {}

    def walk(start, node, depth):
        for nxt in child[node]:
            lo, hi = paths.get((start, nxt), (math.inf, 0))
            paths[(start, nxt)] = (min(lo, depth + 1), max(hi, depth + 1))
            walk(start, nxt, depth + 1)

    for a in list(child):
        walk(a, a, 0)
    expected = sorted([(a, d, lo, hi) for (a, d), (lo, hi) in paths.items()] + [(1, 1, 0, 0), (6, 6, 0, 0)])
    assert got == expected


def test_closure_rejects_cycles(spark):
    ca = spark.createDataFrame(
        [(1, 2, 1, 1), (2, 1, 1, 1)],
        "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, max_levels_of_separation int",
    )
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.closure_from_links(hierarchy.direct_links(ca), hierarchy.self_links(ca), Workspace.fresh(spark, "cycle")).collect()


def test_sample_patients_across_many_buckets(spark):
    patients = spark.range(1, 200001).select(F.col("id").alias("subject_id"))
    n = 50000
    got = {r.subject_id for r in cohort_ops.sample_patients(patients, n, 42).collect()}
    ranked = sorted(range(1, 200001), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert len(got) == n
    assert got == set(ranked[:n])
