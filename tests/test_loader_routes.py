"""What the loaders store is what the jobs read. The files are written from the source tables for the test."""

import gzip
import os

import pyarrow.csv as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortforge.plans import raw
from cohortforge.plans.omop import OmopCohort, patient_index
from cohortforge.schemas import VOCABULARY
from cohortforge.sources.extracts import stage_raw_extracts
from cohortforge.sources.vocabulary_store import read_vocabulary_table, refresh_vocabulary
from cohortforge.staging import Workspace
from cohortforge.tables import Tables


def test_staged_extracts_feed_the_raw_jobs(spark, sf0001, tmp_path):
    for name in ("patients", "admissions", "d_icd_diagnoses", "diagnoses_icd", "labevents"):
        with gzip.open(tmp_path / f"{name}.csv.gz", "wb") as f:
            pc.write_csv(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), f)
    stage_raw_extracts(spark, str(tmp_path), str(tmp_path / "staged"))
    got = raw.raw_cohort_profile(spark, str(tmp_path / "staged")).collect()
    assert got and got == raw.raw_cohort_profile(spark, sf0001).collect()


def test_a_stored_vocabulary_feeds_the_coded_event_jobs(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    for name, spec in VOCABULARY.items():
        lines = ["\t".join(spec.schema.names)]
        if name in ("concept", "concept_ancestor"):
            columns = [F.date_format(c, "yyyyMMdd") if t == "date" else F.col(c).cast("string") for c, t in tables[name].select(spec.schema.names).dtypes]
            lines += [r[0] for r in tables[name].select(F.array_join(F.array(*columns), "\t", "")).collect()]
        (tmp_path / f"{name.upper()}.csv").write_text("\n".join(lines) + "\n")
    store = str(tmp_path / "store")
    refresh_vocabulary(spark, str(tmp_path), store)
    given = {name: read_vocabulary_table(spark, store, name) for name in ("concept", "concept_ancestor")}
    cohort = OmopCohort(Tables(spark, sf0001, given), Workspace.fresh(spark, "stored-vocabulary"))
    got = cohort.stage_patient_index()
    assert sorted(got.collect()) == sorted(patient_index(spark, sf0001).select(got.columns).collect())
