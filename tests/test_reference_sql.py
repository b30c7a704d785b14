"""Every job with a reference query returns exactly the reference rows.

The reference queries run in DuckDB over the same Parquet tables. The jobs
run on the regular tables and on the odd copy, which holds nulls, repeated
rows and repeated keys.
"""

import pytest

from cohortforge.plans import compare, convert, explore, history, omop, raw
from cohortforge.plans.reference_sql import reference_sql, reference_sql_names
from cohortforge.streaming import jobs as streaming
from tests.oracle import assert_same_rows

STREAMING_EQUIVALENTS = {
    "streaming_case_index": "case_index",
    "streaming_latest_labs": "latest_labs",
    "streaming_lab_dedup_ingest": "distinct_labevents",
    "streaming_latest_measurements": "latest_measurements",
    "streaming_raw_target_labels": "raw_target_labels",
}


def _job(name):
    for module in (omop, raw, compare, convert, explore, history, streaming):
        if hasattr(module, name):
            return getattr(module, name)
    return None


BATCH = [n for n in reference_sql_names() if _job(n) is not None]
ORDERED = {"first_admission_measurements"}


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sf001(spark, sf001, oracle_sf001, name):
    assert_same_rows(_job(name)(spark, sf001), oracle_sf001, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_odd(spark, odd_dir, oracle_odd, name):
    assert_same_rows(_job(name)(spark, odd_dir), oracle_odd, reference_sql(name), ordered=name in ORDERED)


def test_every_reference_query_has_a_job():
    orphans = [n for n in reference_sql_names() if _job(n) is None and n not in STREAMING_EQUIVALENTS.values()]
    assert orphans == []
