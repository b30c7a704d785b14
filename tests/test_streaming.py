"""Streams stopped and restarted from their checkpoint end with the batch result.

The source table is split into files that arrive over two runs; later files
hold rows stored later, so results for old chart times arrive late.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from cohortforge.plans import raw
from cohortforge.streaming import jobs as streaming
from tests.oracle import normalized

TABLES_FOR_STATIC_SIDES = ["concept", "concept_ancestor", "person", "visit_occurrence", "patients", "admissions",
                           "d_icd_diagnoses"]


def _split(source_dir, folder, name, parts):
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _release(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


CASES = [
    ("streaming_latest_labs", "labevents", "latest_labs"),
    ("streaming_lab_dedup_ingest", "labevents", "distinct_labevents"),
    ("streaming_case_index", "condition_occurrence", "case_index"),
    ("streaming_latest_measurements", "measurement", "latest_measurements"),
    ("streaming_raw_target_labels", "diagnoses_icd", "raw_target_labels"),
]


def test_streamed_panel_labs_equal_the_batch_job(spark, odd_dir):
    batch, stream = raw.raw_tall_features(spark, odd_dir), streaming.streaming_raw_tall_features(spark, odd_dir)
    assert batch.count() > 0
    assert normalized(map(tuple, stream.select(batch.columns).collect())) == normalized(map(tuple, batch.collect()))
