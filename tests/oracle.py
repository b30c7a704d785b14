"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


class DuckOracle:
    def __init__(self, source_dir):
        self.con = duckdb.connect()
        for path in glob.glob(os.path.join(source_dir, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql):
        cur = self.con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, oracle, sql, ordered=False):
    cols, expected = oracle.rows(sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        assert g == e, f"rows: got {len(got)} expected {len(expected)}; missing {missing}; extra {extra}"
