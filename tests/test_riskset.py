"""Risk-set sampling against a brute-force reading of who is at risk on each case date."""

import datetime as dt
from collections import defaultdict

from cohortforge.operators import riskset
from cohortforge.staging import Workspace
from cohortforge.tables import Tables
from cohortforge.plans.omop import OmopCohort


def _check(rows, person_ids, visits, cases, k):
    span = defaultdict(list)
    for p, d in visits:
        span[p].append(d)
    case_date = dict(cases)

    def at_risk(p, t):
        if p not in span or p not in person_ids:
            return False
        entry, exit_ = min(span[p]), max(span[p])
        end = exit_ if p not in case_date else min(exit_, case_date[p] - dt.timedelta(days=1))
        return entry <= t <= end

    got = defaultdict(list)
    for r in rows:
        got[r.case_person_id].append(r)
    for case, t in cases:
        risk = [p for p in person_ids if at_risk(p, t)]
        chosen = got.get(case, [])
        assert len(chosen) == min(k, len(risk)), (case, len(chosen), len(risk))
        controls = [r.control_person_id for r in chosen]
        assert len(set(controls)) == len(controls)
        assert all(at_risk(p, t) for p in controls)
        assert all(r.index_date == t for r in chosen)
        assert sorted(r.control_rank for r in chosen) == list(range(1, len(chosen) + 1))


def test_small_cohort_with_tiny_and_empty_risk_sets(spark):
    d = dt.date
    person = spark.createDataFrame([(i,) for i in range(1, 9)], "person_id bigint")
    visits = [(1, d(2020, 1, 1)), (1, d(2020, 12, 1)), (2, d(2020, 2, 1)), (2, d(2020, 3, 1)),
              (3, d(2020, 1, 1)), (3, d(2021, 1, 1)), (4, d(2020, 6, 1)), (5, d(2019, 1, 1)),
              (5, d(2022, 1, 1)), (6, d(2020, 5, 1)), (6, d(2020, 5, 1)), (9, d(2020, 1, 1)), (9, d(2021, 1, 1))]
    cases = [(1, d(2020, 6, 1)), (3, d(2020, 2, 15)), (7, d(2020, 6, 1)), (2, d(2018, 1, 1))]
    v = spark.createDataFrame(visits, "person_id bigint, visit_start_date date")
    c = spark.createDataFrame(cases, "person_id bigint, index_date date")
    rows = riskset.risk_set_controls(person, v, c, Workspace.fresh(spark, "riskset-small"), k=2, seed=3).collect()
    _check(rows, set(range(1, 9)), visits, cases, 2)


def test_cohort_from_tables(spark, sf001):
    t = Tables(spark, sf001)
    index = OmopCohort(t).index_plan()
    cases_df = index.filter("is_target = 1").select("person_id", "index_date")
    rows = riskset.risk_set_controls(
        t["person"], t["visit_occurrence"], cases_df, Workspace.fresh(spark, "riskset-sf"), k=4, seed=42
    ).collect()
    visits = [(r.person_id, r.visit_start_date) for r in t["visit_occurrence"].select("person_id", "visit_start_date").collect()]
    person_ids = {r.person_id for r in t["person"].select("person_id").collect()}
    cases = [(r.person_id, r.index_date) for r in cases_df.collect()]
    _check(rows, person_ids, visits, cases, 4)
