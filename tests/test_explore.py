"""Exploration jobs against their definitions, worked out pair by pair or from the jobs they build on."""

from collections import defaultdict
from statistics import median

import pytest

from cohortforge.plans import explore, omop
from cohortforge.staging import Workspace
from cohortforge.tables import Tables


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_association_equals_the_share_of_pairs(spark, folder):
    cohort = omop.OmopCohort(Tables(spark, folder), Workspace.fresh(spark, "association-test"))
    cohort.stage_patient_index()
    cohort.stage_target_labels()
    label = {r.person_id: r.target_ecg_afib for r in cohort.matrix_head().collect()}
    values = defaultdict(dict)
    for r in cohort.stage_tall_features().collect():
        own = values[r.feature_name]
        if r.subject_id in label:
            own[r.subject_id] = max(own.get(r.subject_id, r.feature_value), r.feature_value)
    got = {r.feature_name: r for r in explore.feature_label_association(spark, folder).collect()}
    assert set(got) == {k for k, v in values.items() if v}
    n_cases = sum(label.values())
    for name, r in got.items():
        a, b = ([v for p, v in values[name].items() if label[p] == y] for y in (1, 0))
        assert (r.cases_with, r.controls_with, r.case_share) == (len(a), len(b), len(a) / n_cases)
        won = sum((x > y) + (x == y) / 2 for x in a for y in b)
        assert r.auc == (pytest.approx(won / len(a) / len(b)) if a and b else None)


def test_density_covers_the_measurements_near_first_visits(spark, folder):
    near = defaultdict(list)
    rows = omop.measurements_near_first_visit(spark, folder).collect()
    concept = {r.measurement_id: (r.measurement_concept_id, r.unit_concept_id) for r in Tables(spark, folder)["measurement"].collect()}
    for r in rows:
        near[concept[r.measurement_id]].append(r)
    got = {(r.measurement_concept_id, r.unit_concept_id): r for r in explore.first_admission_lab_density(spark, folder).collect()}
    assert set(got) == set(near)
    for key, r in got.items():
        values = [x.value_as_number for x in near[key] if x.value_as_number is not None]
        assert (r.n_rows, r.n_persons, r.n_values) == (len(near[key]), len({x.person_id for x in near[key]}), len(values))
        assert r.median == (pytest.approx(median(values)) if values else None)


def test_agreement_holds_the_case_index(spark, folder):
    rows = explore.phenotype_definition_agreement(spark, folder).collect()
    by_hierarchy = {(r.person_id, r.hierarchy_date) for r in rows if r.hierarchy_date}
    assert by_hierarchy == {(r.person_id, r.index_date) for r in omop.case_index(spark, folder).collect()}
    assert all(r.hierarchy_date or r.text_date for r in rows) and any(r.text_date for r in rows)
    assert len({r.person_id for r in rows}) == len(rows)
