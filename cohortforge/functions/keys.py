"""Key expressions: reproducible sampling keys and lookback windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(seed: int, id_col: str | Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``; sorting by it gives a seeded uniform order."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), ident.cast("string")))


def days_before(anchor: str | Column, days: int) -> Column:
    """``anchor`` minus a whole number of days, keeping the anchor's type."""
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    return a - F.make_dt_interval(days=F.lit(days))


def within_lookback(t: str | Column, anchor: str | Column, days: int) -> Column:
    """``anchor - days <= t <= anchor``, both ends included."""
    tc = F.col(t) if isinstance(t, str) else t
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    return (tc >= days_before(a, days)) & (tc <= a)


def within_days_after(d: str | Column, anchor: str | Column, days: int) -> Column:
    """``anchor <= d <= anchor + days`` on dates, both ends included."""
    dc = F.col(d) if isinstance(d, str) else d
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    return (dc >= a) & (dc <= F.date_add(a, days))
