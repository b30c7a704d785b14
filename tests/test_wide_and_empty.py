"""Matrices of many columns, labs without values, and files with repeated headers. All rows here are made up for the test."""

import json
import math

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import pivot
from cohortforge.plans import models
from cohortforge.plans.omop import OmopCohort
from cohortforge.schemas import VOCABULARY
from cohortforge.sources.delimited import MalformedInputError, load_lenient, load_strict
from cohortforge.staging import Workspace

WIDTH = 12_000


@pytest.fixture(scope="module")
def wide_tall(spark):
    rows = spark.range(WIDTH).select(
        (F.col("id") % 4).alias("subject_id"),
        F.concat(F.when(F.col("id") % 2 == 0, "condition_").otherwise("measurement_"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("feature_name"),
        (F.col("id") + 1).cast("double").alias("feature_value"),
    )
    return rows


def test_pivot_has_no_limit_unless_the_caller_sets_one(wide_tall):
    names = pivot.discover_feature_names(wide_tall)
    assert len(names) == WIDTH
    entries = pivot.feature_map(wide_tall, names).select("subject_id", pivot.dense_values(F.col("_m"), WIDTH).alias("v")).collect()
    for row in entries:
        held = {names[i]: v for i, v in enumerate(row.v) if v is not None}
        assert len(row.v) == WIDTH
        assert held == {n: int(n[-6:]) + 1.0 for n in names if int(n[-6:]) % 4 == row.subject_id}


def test_risk_model_trains_on_more_than_ten_thousand_features(spark, wide_tall):
    head = spark.createDataFrame([(i, 1950 + i, "FEMALE", i % 2) for i in range(40)], "person_id bigint, year_of_birth int, gender string, target_ecg_afib int")
    vectors = models.feature_vectors(wide_tall, head, pivot.discover_feature_names(wide_tall))
    assert type(vectors.orderBy("person_id").first()["_features"]).__name__ == "SparseVector"
    assert models.risk_model_scores(vectors).count() == 40


def test_stored_matrix_takes_room_for_values_only_and_keeps_them_exactly(spark, wide_tall):
    odd = {"a.b`c": 0.1, 'quo"te\\ \t\r\n': -1e-320, "Case": math.inf, "case": -0.0, "é, {}": 1 / 3, "none": None, "nan": math.nan}
    tall = wide_tall.unionByName(spark.createDataFrame([(1, name, v) for name, v in odd.items()] + [(1, "a.b`c", -5.0)], "subject_id bigint, feature_name string, feature_value double"))
    ws = Workspace.fresh(spark, "wide-matrix")
    people = spark.createDataFrame([(i, 1950 + i, 8532) for i in range(6)], "person_id bigint, year_of_birth int, gender_concept_id bigint")
    concept = spark.createDataFrame([(8532, 'FE"MALE\n', None)], "concept_id bigint, concept_name string, invalid_reason string")
    ws.write(people.selectExpr("person_id", "date'2020-01-01' AS index_date", "0 AS is_target"), "patient_index")
    ws.write(people.selectExpr("person_id AS subject_id", "1 AS target_ecg_afib").filter("subject_id < 5"), "target_labels")
    ws.write(tall, "tall_features")
    matrix = OmopCohort({"person": people, "concept": concept}, ws).stage_matrix()
    names = pivot.byte_order([*pivot.discover_feature_names(wide_tall), *odd])
    assert matrix.columns[5:] == ["case_1" if name == "case" else name for name in names]

    rows = {r.person_id: r for r in matrix.collect()}
    assert sorted(rows) == list(range(6)) and tuple(rows[5][:5]) == (5, rows[0].index_date, 1955, 'FE"MALE\n', 0)
    assert all(v is None for v in rows[5][5:])
    held = {name: repr(v) for name, v in zip(names, rows[1][5:]) if v is not None}
    assert held == {n: repr(int(n[-6:]) + 1.0) for n in names if n not in odd and int(n[-6:]) % 4 == 1} | {n: repr(v) for n, v in odd.items() if v is not None}

    stored = [json.loads(r.value) for r in spark.read.text(ws.path("omop_feature_matrix")).collect()]
    assert sum(v is not None for row in stored for v in row.values()) == 6 * 5 + WIDTH + len(odd) - 1


def test_models_leave_out_labs_without_values(spark):
    rows = [(i, "F" if i % 3 else "M", 40 + i % 30, i % 2, None, float(i % 2 * 5 + i % 7)) for i in range(200)]
    table = spark.createDataFrame(rows, "subject_id bigint, gender string, age int, target_ecg_afib int, RDW double, MCHC double")
    assert models.propensity_scores(table, ["RDW", "MCHC"]).filter("score between 0 and 1").count() == 200
    result = models.model_validation(table, table, ["RDW", "MCHC"]).first()
    assert result.validation_auc > 0.8 and result.holdout_auc > 0.8


def test_only_one_header_per_file_is_dropped(spark, tmp_path):
    spec = VOCABULARY["concept_synonym"]
    header = "\t".join(spec.schema.names)
    line = "\t".join("7" if f.dataType.typeName() in ("long", "integer") else "x" for f in spec.schema.fields)
    for i in range(2):
        (tmp_path / f"in{i}").mkdir()
    for name in ("a", "b"):
        (tmp_path / "in0" / name).write_text(f"{header}\n{line}\n")
        (tmp_path / "in1" / name).write_text(f"{header}\n{line}\n" + (f"{header}\n" if name == "b" else ""))
    assert load_strict(spark, str(tmp_path / "in0"), spec, str(tmp_path / "out0")).count() == 2
    result = load_lenient(spark, str(tmp_path / "in1"), spec, str(tmp_path / "out1"))
    assert (result.lines_read, result.lines_dropped, result.frame.count()) == (3, 0, 3)
    with pytest.raises(MalformedInputError):
        load_strict(spark, str(tmp_path / "in1"), spec, str(tmp_path / "out2"))
