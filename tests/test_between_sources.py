"""Comparisons of the coded events with the raw extracts, worked out person by person from the jobs they build on."""

import hashlib
from collections import defaultdict
from datetime import date
from math import sqrt
from statistics import mean, stdev

import pytest

from cohortforge.plans import compare, omop, raw
from cohortforge.tables import Tables


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cohorts_are_paired_by_gender_and_age(spark, folder):
    cells = defaultdict(lambda: ([], []))
    names = {8507: "M", 8532: "F"}
    label = {r.subject_id: r.target_ecg_afib for r in omop.target_labels(spark, folder).collect()}
    index = {r.person_id: r.index_date for r in omop.patient_index(spark, folder).collect()}
    for r in Tables(spark, folder)["person"].collect():
        day = index.get(r.person_id)
        if day and r.gender_concept_id in names:
            cells[names[r.gender_concept_id], (day.year - r.year_of_birth) // 5 * 5][0].append((r.person_id, label[r.person_id]))
    for r in raw.filtered_feature_matrix_full(spark, folder).collect():
        if r.gender in ("M", "F"):
            cells[r.gender, r.age // 5 * 5][1].append((r.subject_id, r.target_ecg_afib))
    key = lambda x: (hashlib.md5(f"42:{x[0]}".encode()).hexdigest(), x[0])
    expected = {
        (a[0], b[0], gender, age, a[1], b[1]) for (gender, age), sides in cells.items() for a, b in zip(*(sorted(s, key=key) for s in sides))
    }
    rows = compare.cross_cohort_matching(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_lab_shift_compares_one_value_per_person(spark, folder):
    items = defaultdict(set)
    for r in Tables(spark, folder)["lab_concept_map"].collect():
        if r.measurement_concept_id is not None:
            items[r.itemid].add(r.measurement_concept_id)
    coded, extracts = defaultdict(dict), defaultdict(list)
    for r in omop.latest_measurements(spark, folder).collect():
        for item in (i for i, concepts in items.items() if r.measurement_concept_id in concepts):
            coded[item][r.subject_id] = max(r.feature_value, coded[item].get(r.subject_id, r.feature_value))
    for r in raw.lab_latest_all_items(spark, folder).collect():
        extracts[r.itemid].append(r.feature_value)
    got = {r.itemid: r for r in compare.lab_shift_between_sources(spark, folder).collect()}
    assert set(got) == set(items)
    for item, r in got.items():
        a, b = list(coded[item].values()), extracts[item]
        assert (r.coded_n, r.raw_n) == (len(a), len(b))
        assert r.coded_mean == (pytest.approx(mean(a)) if a else None)
        assert r.raw_sd == (pytest.approx(stdev(b)) if len(b) > 1 else None)
        spread = sqrt((stdev(a) ** 2 + stdev(b) ** 2) / 2) if min(len(a), len(b)) > 1 else 0
        assert r.shift == (pytest.approx((mean(b) - mean(a)) / spread) if spread else None)


def test_retired_concepts_change_cases(spark, tmp_path):
    """Three persons made up for the test; the second release retires the concept that two of them were diagnosed with."""
    day = lambda n: date(2150, 1, n)
    tables = {
        "person": ([(1,), (2,), (3,)], "person_id long"),
        "visit_occurrence": ([(1, day(9)), (3, day(5))], "person_id long, visit_start_date date"),
        "condition_occurrence": ([(1, 1, 11, day(2)), (2, 2, 11, day(3)), (3, 2, 12, day(4)), (4, 3, 12, day(1))], "condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    store = tmp_path / "store" / "versions"
    for version, reason in (("a", None), ("b", "D")):
        concepts = [(i, f"c{i}", r) for i, r in ((10, None), (11, reason), (12, None))]
        spark.createDataFrame(concepts, "concept_id long, concept_name string, invalid_reason string").write.parquet(str(store / version / "concept"))
        links = [(10, i, 1, 1) for i in (11, 12)]
        spark.createDataFrame(
            links, "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int, max_levels_of_separation int"
        ).write.parquet(str(store / version / "concept_ancestor"))
    impact = lambda a, b: sorted(map(tuple, omop.vocabulary_update_impact(spark, str(tmp_path), str(tmp_path / "store"), a, b, root=10).collect()))
    assert impact("a", "b") == [(1, 1, 0, day(2), day(9)), (2, 1, 1, day(3), day(4))]
    assert impact("b", "b") == []
