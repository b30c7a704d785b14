"""Cohort operators: who is a case, who is a control, and each person's index time.

Per-person "first" and "latest" picks are grouped aggregates (``min``/``max``
over a struct) rather than ranked windows, so Spark combines them map-side
before the shuffle and a person with a third of all rows costs one partial
row per task instead of one huge sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import sample_key
from .vocabulary import valid_concepts

# --- coded-event route -------------------------------------------------------


def phenotype_events(condition_occurrence: DataFrame, concept_set: DataFrame) -> DataFrame:
    """Condition records whose concept is in ``concept_set`` (column ``concept_id``).

    Repeated records stay repeated; persons missing from ``person`` are kept.
    """
    ids = concept_set.select(F.col("concept_id").alias("condition_concept_id"))
    return condition_occurrence.join(ids, "condition_concept_id", "left_semi").select(
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date"
    )


def case_index(events: DataFrame) -> DataFrame:
    """Earliest qualifying condition date per person, flagged ``is_target = 1``."""
    return events.groupBy("person_id").agg(
        F.min("condition_start_date").alias("index_date"), F.lit(1).alias("is_target")
    )


def non_cases(person: DataFrame, cases: DataFrame) -> DataFrame:
    """Persons who are not cases, as an anti-join (a null case id cannot empty the result)."""
    return person.select("person_id").join(cases.select("person_id"), "person_id", "left_anti")


def control_index(person: DataFrame, visit_occurrence: DataFrame, cases: DataFrame) -> DataFrame:
    """Latest visit date of every person who is not a case, flagged ``is_target = 0``.

    A control without visits keeps a null index date. Visits are reduced to
    one row per person before the join.
    """
    last_visit = visit_occurrence.groupBy("person_id").agg(F.max("visit_start_date").alias("index_date"))
    return non_cases(person, cases).join(last_visit, "person_id", "left").select(
        "person_id", "index_date", F.lit(0).alias("is_target")
    )


def patient_index(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Cases and controls stacked as ``(person_id, index_date, is_target)``."""
    cols = ["person_id", "index_date", "is_target"]
    return cases.select(*cols).unionByName(controls.select(*cols))


def target_labels(index: DataFrame) -> DataFrame:
    """The case flag of the patient index as ``(subject_id, target_ecg_afib)``."""
    return index.select(F.col("person_id").alias("subject_id"), F.col("is_target").alias("target_ecg_afib"))


def first_visit(visit_occurrence: DataFrame) -> DataFrame:
    """Earliest visit start date per person, as ``(person_id, first_adm_date)``."""
    return visit_occurrence.groupBy("person_id").agg(F.min("visit_start_date").alias("first_adm_date"))


def multi_phenotype_case_index(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    concept_ancestor: DataFrame,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Earliest valid diagnosis date per person under every root of a list.

    ``roots`` has a column ``root_concept_id``; by default every ancestor with
    a link of at least one level. Conditions are first reduced to one row per
    (person, concept), then expanded through the closure, so repeated records
    never multiply the fan-out through the hierarchy.
    """
    ca = concept_ancestor
    if roots is None:
        roots = ca.filter(F.col("min_levels_of_separation") >= 1).select(
            F.col("ancestor_concept_id").alias("root_concept_id")
        )
    pairs = (
        ca.join(roots.select(F.col("root_concept_id").alias("ancestor_concept_id")), "ancestor_concept_id", "left_semi")
        .select(F.col("ancestor_concept_id").alias("root_concept_id"), F.col("descendant_concept_id").alias("concept_id"))
        .join(valid_concepts(concept).select("concept_id"), "concept_id", "left_semi")
        .distinct()
    )
    first = condition_occurrence.groupBy("person_id", F.col("condition_concept_id").alias("concept_id")).agg(
        F.min("condition_start_date").alias("first_date")
    )
    return (
        first.join(pairs, "concept_id")
        .groupBy("root_concept_id", "person_id")
        .agg(F.min("first_date").alias("index_date"))
    )


# --- raw-extract route -------------------------------------------------------


def sample_patients(patients: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample of ``n`` patients without replacement.

    Patients are ranked by the MD5 of ``'<seed>:<subject_id>'`` (ties by id)
    and the first ``n`` are kept, or all when there are fewer. The rank is
    never computed globally: a histogram over the first four hex digits of
    the key (at most 65,536 buckets) finds the bucket holding the n-th key,
    every bucket before it is kept whole, and only that one bucket is ordered.
    """
    keyed = patients.select("subject_id").withColumn("_key", sample_key(seed, "subject_id"))
    keyed = keyed.withColumn("_bucket", F.conv(F.substring("_key", 1, 4), 16, 10).cast("int"))
    histogram = sorted(tuple(r) for r in keyed.groupBy("_bucket").count().collect())
    taken = 0
    for bucket, count in histogram:
        if taken + count >= n:
            head = keyed.filter(F.col("_bucket") < bucket)
            rest = keyed.filter(F.col("_bucket") == bucket).orderBy("_key", "subject_id").limit(n - taken)
            return head.select("subject_id").unionByName(rest.select("subject_id"))
        taken += count
    return keyed.select("subject_id")


def latest_admission(admissions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Most recent admission of each subject in ``subjects``.

    Returns ``(subject_id, index_visit_id, index_date)``: the hadm_id and
    admittime with the latest admittime, the larger hadm_id on equal times.
    Identical repeated admission rows change nothing.
    """
    adm = admissions.select("subject_id", "hadm_id", "admittime").join(
        subjects.select("subject_id"), "subject_id", "left_semi"
    )
    latest = adm.groupBy("subject_id").agg(F.max(F.struct("admittime", "hadm_id")).alias("_last"))
    return latest.select(
        "subject_id",
        F.col("_last.hadm_id").alias("index_visit_id"),
        F.col("_last.admittime").alias("index_date"),
    )


def diagnosed_by_index(
    diagnoses_icd: DataFrame, admissions: DataFrame, cohort_index: DataFrame, codes: DataFrame
) -> DataFrame:
    """Cohort subjects with a matching diagnosis in an admission begun by their index time.

    A diagnosis matches on code and ICD version exactly; its admission must
    exist in ``admissions`` with ``admittime <= index_date``. The most
    selective filter (the code set) runs first, and diagnoses are reduced to
    distinct (subject, admission) pairs before the time test.
    """
    dx = (
        diagnoses_icd.join(codes.select("icd_code", "icd_version"), ["icd_code", "icd_version"], "left_semi")
        .select("subject_id", "hadm_id")
        .distinct()
        .join(cohort_index.select("subject_id", "index_date"), "subject_id")
    )
    adm = admissions.select(F.col("hadm_id").alias("_hadm"), "admittime")
    cond = (dx["hadm_id"] == adm["_hadm"]) & (adm["admittime"] <= dx["index_date"])
    return dx.join(adm, cond, "left_semi").select("subject_id").distinct()


def flag_cohort(cohort_index: DataFrame, positives: DataFrame, label: str = "target_ecg_afib") -> DataFrame:
    """Label every cohort subject 1 if in ``positives`` and 0 otherwise."""
    hits = positives.select("subject_id").distinct().withColumn("_hit", F.lit(1))
    return cohort_index.select("subject_id").join(hits, "subject_id", "left").select(
        "subject_id", F.coalesce(F.col("_hit"), F.lit(0)).alias(label)
    )


def attach_demographics(matrix: DataFrame, patients: DataFrame) -> DataFrame:
    """Append ``gender`` and ``anchor_age`` as ``age``; rows without a patient are dropped."""
    demo = patients.select("subject_id", "gender", F.col("anchor_age").alias("age"))
    return matrix.join(demo, "subject_id", "inner").select(*matrix.columns, "gender", "age")


def apply_criteria(df: DataFrame, criteria: Column | None = None) -> DataFrame:
    """Keep rows meeting ``criteria`` (default ``age >= 0``, which also drops unknown ages)."""
    return df.filter(criteria if criteria is not None else F.col("age") >= 0)


def age_and_gender_criteria(min_age: int = 0, max_age: int | None = None, gender: str | None = None) -> Column:
    """Inclusion rule from an age range and an optional gender."""
    rule = F.col("age") >= min_age
    if max_age is not None:
        rule = rule & (F.col("age") <= max_age)
    if gender is not None:
        rule = rule & (F.col("gender") == gender)
    return rule
