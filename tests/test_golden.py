"""Two tiny hand-made cohorts with fully known results.

Case A (coded events, root 4068155): person 1 has a target code, a repeated
condition and two measurement concepts sharing a name; person 2 has only a
deprecated target code and a lab with a null value; person 3 has no visit;
person 4 has an unknown gender. Case B (raw extracts): patient 1 sits on both
window edges, patient 2 has a code under the wrong ICD version and a tie,
patient 3 was never admitted, patient 4 has a diagnosis in an unknown
admission.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortforge.plans.omop import FIRST_ADMISSION_ORDER, OmopCohort, omop_profile
from cohortforge.plans.raw import RawCohort, raw_profile
from cohortforge.operators import cohort as cohort_ops
from cohortforge.operators import features as feature_ops
from cohortforge.staging import Workspace

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat


@pytest.fixture(scope="module")
def case_a(spark):
    concept = spark.createDataFrame(
        [
            (4068155, "Target root", "S", None), (11, "Target child", "S", None), (12, "Target retired", None, "D"),
            (21, "Hypertension", "S", None), (22, "Old code", None, "U"), (31, "RDW", "S", None),
            (32, "RDW", "S", None), (33, "Urea", "S", None), (41, "percent", "S", None),
            (8507, "MALE", "S", None), (8532, "FEMALE", "S", None), (9000, "Female", "S", None),
        ],
        "concept_id bigint, concept_name string, standard_concept string, invalid_reason string",
    )
    ancestor = spark.createDataFrame(
        [(4068155, 4068155, 0, 0), (4068155, 11, 1, 1), (4068155, 12, 1, 1), (21, 21, 0, 0)],
        "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, "
        "max_levels_of_separation int",
    )
    person = spark.createDataFrame(
        [(1, 1950, 8532), (2, 1960, 8507), (3, 1970, 8532), (4, 1980, 0)],
        "person_id bigint, year_of_birth int, gender_concept_id bigint",
    )
    visits = spark.createDataFrame(
        [(1, D("2020-01-01")), (1, D("2020-09-01")), (2, D("2020-02-01")), (2, D("2020-06-01")), (4, D("2020-03-01"))],
        "person_id bigint, visit_start_date date",
    )
    conditions = spark.createDataFrame(
        [
            (1, 1, 11, D("2020-03-01")), (2, 1, 4068155, D("2020-08-01")), (3, 1, 21, D("2020-01-01")),
            (4, 1, 21, D("2020-03-01")), (5, 2, 12, D("2020-02-01")), (6, 2, 22, D("2020-02-01")),
            (7, 2, 21, D("2020-06-02")), (8, 3, 21, D("2020-01-01")),
        ],
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, condition_start_date date",
    )
    measurement = spark.createDataFrame(
        [
            (1, 1, 31, D("2020-01-03"), 15.0, 41), (2, 1, 31, D("2020-03-01"), 13.0, 41),
            (3, 1, 32, D("2020-01-04"), 14.0, 41), (4, 1, 31, D("2020-03-02"), 99.0, 41),
            (5, 2, 33, D("2020-02-01"), 20.0, None), (6, 2, 33, D("2020-02-02"), None, None),
            (7, 3, 31, D("2020-01-01"), 12.0, 41),
        ],
        "measurement_id bigint, person_id bigint, measurement_concept_id bigint, measurement_date date, "
        "value_as_number double, unit_concept_id bigint",
    )
    return {
        "concept": concept, "concept_ancestor": ancestor, "person": person, "visit_occurrence": visits,
        "condition_occurrence": conditions, "measurement": measurement,
    }


@pytest.fixture(scope="module")
def cohort_a(spark, case_a):
    c = OmopCohort(case_a, Workspace.fresh(spark, "golden-a"))
    c.run()
    return c


def test_case_a_tall_features(cohort_a):
    got = sorted(tuple(r) for r in cohort_a.tall_features().collect())
    assert got == [
        (1, "condition_Hypertension", 1.0), (1, "condition_Hypertension", 1.0),
        (1, "measurement_RDW", 13.0), (1, "measurement_RDW", 14.0), (2, "measurement_Urea", 20.0),
    ]


def test_case_a_matrix(cohort_a):
    m = cohort_a.matrix()
    assert m.columns == [
        "person_id", "index_date", "year_of_birth", "gender", "target_ecg_afib",
        "condition_Hypertension", "measurement_RDW", "measurement_Urea",
    ]
    assert sorted(tuple(r) for r in m.collect()) == [
        (1, D("2020-03-01"), 1950, "FEMALE", 1, 1.0, 14.0, None),
        (2, D("2020-06-01"), 1960, "MALE", 0, None, None, 20.0),
        (3, None, 1970, "FEMALE", 0, None, None, None),
        (4, D("2020-03-01"), 1980, None, 0, None, None, None),
    ]


def test_case_a_profile_in_order(cohort_a, case_a):
    rows = [tuple(r) for r in omop_profile(cohort_a.matrix(), case_a["concept"]).collect()]
    assert rows == [
        ("Demographics", "Year of Birth", None, "Continuous", "N/A", "1965.0", "12.91"),
        ("Demographics", "Gender", 8532, "Categorical", "FEMALE", "2", "50.0"),
        ("Demographics", "Gender", 8507, "Categorical", "MALE", "1", "25.0"),
        ("Demographics", "Gender", None, "Categorical", None, "1", "25.0"),
        ("Target / Outcome", "Atrial Fibrillation (Target)", 4068155, "Categorical", "0", "3", "75.0"),
        ("Target / Outcome", "Atrial Fibrillation (Target)", 4068155, "Categorical", "1", "1", "25.0"),
    ]


def test_case_a_first_admission_measurements(case_a):
    near = feature_ops.measurements_near_first_visit(
        case_a["measurement"], cohort_ops.first_visit(case_a["visit_occurrence"]), case_a["concept"]
    ).drop("measurement_id")
    rows = [tuple(r) for r in feature_ops.preview_in_order(near, FIRST_ADMISSION_ORDER).select(
        "person_id", "measurement_name", "measurement_date", "value_as_number", "unit", "first_adm_date").collect()]
    assert rows == [
        (1, "RDW", D("2020-01-03"), 15.0, "percent", D("2020-01-01")),
        (2, "Urea", D("2020-02-01"), 20.0, None, D("2020-02-01")),
        (2, "Urea", D("2020-02-02"), None, None, D("2020-02-01")),
    ]


def test_case_a_reconciliation(cohort_a):
    from cohortforge.operators.profile import case_counts

    row = case_counts(cohort_a.patient_index(), cohort_a.target_labels(), cohort_a.matrix()).first()
    assert tuple(row) == (1, 1, 1)


@pytest.fixture(scope="module")
def case_b(spark):
    patients = spark.createDataFrame(
        [(1, "F", 70), (2, "M", 50), (3, "F", 30), (4, "M", 90)], "subject_id bigint, gender string, anchor_age int"
    )
    admissions = spark.createDataFrame(
        [(1, 101, T("2150-01-01 08:00:00")), (1, 102, T("2150-07-01 08:00:00")), (2, 201, T("2150-03-01 12:00:00")),
         (4, 401, T("2150-05-01 00:00:00"))],
        "subject_id bigint, hadm_id bigint, admittime timestamp_ntz",
    )
    dictionary = spark.createDataFrame(
        [("42731", 9, "Atrial fibrillation"), ("I480", 10, "Paroxysmal atrial fibrillation"),
         ("42731", 10, "Unrelated"), ("0010", 9, "Cholera")],
        "icd_code string, icd_version int, long_title string",
    )
    diagnoses = spark.createDataFrame(
        [(1, 101, "42731", 9), (1, 102, "I480", 10), (2, 201, "42731", 10), (4, 401, "0010", 9), (4, 999, "I480", 10)],
        "subject_id bigint, hadm_id bigint, icd_code string, icd_version int",
    )
    labs = spark.createDataFrame(
        [
            (1, 1, 51277, T("2150-01-02 08:00:00"), 14.0), (2, 1, 51249, T("2150-01-02 07:59:59"), 33.0),
            (3, 1, 51006, T("2150-06-01 00:00:00"), 18.0), (4, 1, 51006, T("2150-07-01 08:00:00"), 22.0),
            (5, 1, 51301, T("2150-07-01 08:00:01"), 9.0), (6, 2, 51301, T("2150-02-01 00:00:00"), 7.5),
            (7, 2, 51301, T("2150-02-15 00:00:00"), None), (8, 2, 51277, T("2150-02-01 00:00:00"), 13.0),
            (9, 2, 51277, T("2150-02-01 00:00:00"), 12.0), (10, 2, 50000, T("2150-02-01 00:00:00"), 1.0),
        ],
        "labevent_id bigint, subject_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double",
    )
    return {"patients": patients, "admissions": admissions, "d_icd_diagnoses": dictionary,
            "diagnoses_icd": diagnoses, "labevents": labs}


@pytest.fixture(scope="module")
def filtered_b(spark, case_b):
    c = RawCohort(case_b, Workspace.fresh(spark, "golden-b"))
    c.run()
    return c.stage_filtered()


def test_case_b_filtered_matrix(filtered_b):
    assert filtered_b.columns == [
        "subject_id", "index_date", "target_ecg_afib", "MCHC", "RDW", "Urea Nitrogen", "White Blood Cells", "gender", "age",
    ]
    assert sorted(tuple(r) for r in filtered_b.collect()) == [
        (1, T("2150-07-01 08:00:00"), 1, None, 14.0, 22.0, None, "F", 70),
        (2, T("2150-03-01 12:00:00"), 0, None, 13.0, None, 7.5, "M", 50),
        (4, T("2150-05-01 00:00:00"), 0, None, None, None, None, "M", 90),
    ]


def test_case_b_profile_in_order(filtered_b):
    rows = [tuple(r) for r in raw_profile(filtered_b).collect()]
    assert rows == [
        ("Demographics", "Anchor Age", "Continuous", "N/A", "70.0", "20.0"),
        ("Lab Feature", "MCHC", "Continuous", "N/A", None, None),
        ("Lab Feature", "RDW", "Continuous", "N/A", "13.5", "0.71"),
        ("Lab Feature", "Urea Nitrogen", "Continuous", "N/A", "22.0", None),
        ("Lab Feature", "White Blood Cells", "Continuous", "N/A", "7.5", None),
        ("Demographics", "Gender", "Categorical", "F", "1", "33.3"),
        ("Demographics", "Gender", "Categorical", "M", "2", "66.7"),
        ("Target / Outcome", "ecg_afib", "Categorical", "0", "2", "66.7"),
        ("Target / Outcome", "ecg_afib", "Categorical", "1", "1", "33.3"),
    ]


def test_case_b_panel_events_edges(case_b):
    index = cohort_ops.latest_admission(case_b["admissions"], case_b["patients"])
    events = feature_ops.lab_panel_events(case_b["labevents"], index)
    ids = sorted(r.labevent_id for r in events.collect())
    assert ids == [1, 3, 4, 6, 8, 9]
    assert events.filter(F.col("labevent_id") == 2).count() == 0
