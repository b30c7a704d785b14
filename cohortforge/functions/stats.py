"""Column expressions for summary statistics printed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORKING_SCALE = 10
"""Statistics are first fixed to this many decimal places, which absorbs the
last-bit noise of floating-point sums before the half-away-from-zero rounding."""


def rounded(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` as an exact decimal."""
    return F.round(col.cast(f"decimal(38,{WORKING_SCALE})"), places)


def decimal_text(col: Column, places: int) -> Column:
    """Round to ``places`` and print the shortest decimal with at least one place.

    ``1965.0``, ``12.91``, ``13.5``; null stays null. Values are printed in
    plain notation, never with an exponent.
    """
    return F.regexp_replace(rounded(col, places).cast("string"), r"(\.\d+?)0+$", "$1")


def percent_of(count: Column, total: Column, places: int = 1) -> Column:
    """``100 * count / total`` rounded to ``places`` and printed as text."""
    return decimal_text(F.lit(100.0) * count / total, places)
