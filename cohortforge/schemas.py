"""Declared table schemas.

Vocabulary tables follow the OMOP vocabulary layout: ``required`` names the
columns that may not be null. Clinical tables list every column of the source
extracts so that streams and text files can be read without inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, D, DT, TS = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampNTZType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


@dataclass(frozen=True)
class TableSpec:
    """A declared table: its schema and the columns that must not be null."""

    name: str
    schema: StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _spec(name: str, fields: list[tuple[str, DataType, bool]]) -> TableSpec:
    schema = struct(*[(n, t) for n, t, _ in fields])
    return TableSpec(name, schema, tuple(n for n, _, req in fields if req))


# The nine vocabulary tables, in load order; True marks a required column.
VOCABULARY = {
    "vocabulary": _spec("vocabulary", [
        ("vocabulary_id", S, True), ("vocabulary_name", S, True), ("vocabulary_reference", S, False),
        ("vocabulary_version", S, False), ("vocabulary_concept_id", L, True),
    ]),
    "domain": _spec("domain", [
        ("domain_id", S, True), ("domain_name", S, True), ("domain_concept_id", L, True),
    ]),
    "concept_class": _spec("concept_class", [
        ("concept_class_id", S, True), ("concept_class_name", S, True), ("concept_class_concept_id", L, True),
    ]),
    "relationship": _spec("relationship", [
        ("relationship_id", S, True), ("relationship_name", S, True), ("is_hierarchical", S, True),
        ("defines_ancestry", S, True), ("reverse_relationship_id", S, True), ("relationship_concept_id", L, True),
    ]),
    "concept": _spec("concept", [
        ("concept_id", L, True), ("concept_name", S, True), ("domain_id", S, True), ("vocabulary_id", S, True),
        ("concept_class_id", S, True), ("standard_concept", S, False), ("concept_code", S, True),
        ("valid_start_date", DT, True), ("valid_end_date", DT, True), ("invalid_reason", S, False),
    ]),
    "concept_relationship": _spec("concept_relationship", [
        ("concept_id_1", L, True), ("concept_id_2", L, True), ("relationship_id", S, True),
        ("valid_start_date", DT, True), ("valid_end_date", DT, True), ("invalid_reason", S, False),
    ]),
    "concept_ancestor": _spec("concept_ancestor", [
        ("ancestor_concept_id", L, True), ("descendant_concept_id", L, True),
        ("min_levels_of_separation", I, True), ("max_levels_of_separation", I, True),
    ]),
    "concept_synonym": _spec("concept_synonym", [
        ("concept_id", L, False), ("concept_synonym_name", S, False), ("language_concept_id", L, False),
    ]),
    "drug_strength": _spec("drug_strength", [
        ("drug_concept_id", L, True), ("ingredient_concept_id", L, True), ("amount_value", D, False),
        ("amount_unit_concept_id", L, False), ("numerator_value", D, False), ("numerator_unit_concept_id", L, False),
        ("denominator_value", D, False), ("denominator_unit_concept_id", L, False), ("box_size", I, False),
        ("valid_start_date", DT, True), ("valid_end_date", DT, True), ("invalid_reason", S, False),
    ]),
}

# Clinical tables of the coded-event route.
CONDITION_OCCURRENCE = struct(
    ("condition_occurrence_id", L), ("person_id", L), ("condition_concept_id", L), ("condition_start_date", DT),
    ("condition_start_datetime", TS), ("condition_end_date", DT), ("condition_type_concept_id", L),
    ("visit_occurrence_id", L), ("condition_source_value", S), ("condition_source_concept_id", L),
)
MEASUREMENT = struct(
    ("measurement_id", L), ("person_id", L), ("measurement_concept_id", L), ("measurement_date", DT),
    ("measurement_datetime", TS), ("value_as_number", D), ("value_source_value", S), ("unit_concept_id", L),
    ("range_low", D), ("range_high", D), ("visit_occurrence_id", L), ("measurement_type_concept_id", L),
)

# Raw hospital extracts.
RAW_EXTRACTS = {
    "patients": struct(
        ("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I), ("anchor_year_group", S), ("dod", DT),
    ),
    "admissions": struct(
        ("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
        ("admission_type", S), ("admission_location", S), ("discharge_location", S), ("insurance", S),
        ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS), ("edouttime", TS),
        ("hospital_expire_flag", I),
    ),
    "d_icd_diagnoses": struct(("icd_code", S), ("icd_version", I), ("long_title", S)),
    "diagnoses_icd": struct(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S), ("icd_version", I)),
    "labevents": struct(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", L),
        ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D), ("valueuom", S),
        ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S),
    ),
}
LABEVENTS = RAW_EXTRACTS["labevents"]
DIAGNOSES_ICD = RAW_EXTRACTS["diagnoses_icd"]
