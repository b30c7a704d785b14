"""Percentiles and running totals of groups that are cut into ranges, against sorting them whole."""

import random

import numpy as np

from cohortforge.operators.selection import percentiles, total_before
from cohortforge.staging import Workspace


def test_percentiles_of_large_groups_are_exact(spark):
    rng = random.Random(3)
    groups = {
        (1, None): [rng.gauss(0, 1e6) for _ in range(4000)], (1, 2): [rng.choice([1.0, 2.0]) for _ in range(3001)],
        (2, 2): [float(10 ** rng.randrange(0, 300)) for _ in range(2000)], (None, 3): [5.0], (4, 4): [1.0, 2.0],
    }
    rows = [(a, b, v) for (a, b), values in groups.items() for v in values] + [(1, 2, None), (9, 9, None)]
    rng.shuffle(rows)
    shares = {"low": 0.1, "median": 0.5, "top": 1.0}
    for rows_per_task in (20, 10**6):
        table = spark.createDataFrame(rows, "a int, b int, v double")
        got = percentiles(table, ["a", "b"], "v", shares, Workspace.fresh(spark, "percentiles"), rows_per_task).collect()
        assert len(got) == len(groups)
        for r in got:
            assert np.allclose([r.low, r.median, r.top], np.percentile(groups[r.a, r.b], [10, 50, 100]), rtol=1e-12)


def test_totals_before_each_value(spark):
    rng = random.Random(4)
    rows = [(g, float(v), rng.randrange(5)) for g, n in ((1, 3000), (2, 3)) for v in rng.sample(range(10**6), n)]
    got = total_before(spark.createDataFrame(rows, "g int, v double, n int"), "g", "v", "n", "before", rows_per_task=50).collect()
    expected = {}
    for g in (1, 2):
        total = 0
        for _, v, n in sorted(r for r in rows if r[0] == g):
            expected[g, v] = total
            total += n
    assert {(r.g, r.v): r.before for r in got} == expected
