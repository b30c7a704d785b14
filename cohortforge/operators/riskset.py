"""Risk-set (incidence density) sampling of controls.

For every case with index date ``t``, draw ``k`` distinct controls uniformly
from the persons at risk at ``t``: persons under observation that day (from
their first to their last visit) who have not become a case by then. A person
can serve as a control for several cases, and a later case can serve as a
control before its own diagnosis.

No case is ever paired with its whole risk set. Each person's days at risk are
split into calendar blocks whose lengths are powers of two, at most two of each
length. A day lies in one block of each length, so the risk set on that day is
the union of a few blocks of known size, without overlap. A case picks its
distinct ranks in that union, and an equality join on block and position finds
the persons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import Workspace
from .ranking import number_in_groups

LEVELS = 23
FIRST_DAY = 1 << 20
"""Added to days since 1970, so that all dates of a calendar count from above 0."""


def at_risk_intervals(person: DataFrame, visit_occurrence: DataFrame, cases: DataFrame) -> DataFrame:
    """``(person_id, entry, end)``: days on which each person can be a control."""
    observed = visit_occurrence.groupBy("person_id").agg(
        F.min("visit_start_date").alias("entry"), F.max("visit_start_date").alias("exit")
    ).join(person.select("person_id"), "person_id", "left_semi")
    case_dates = cases.filter(F.col("index_date").isNotNull()).select("person_id", F.col("index_date").alias("_case_date"))
    intervals = observed.join(case_dates, "person_id", "left").withColumn(
        "end",
        F.when(F.col("_case_date").isNull(), F.col("exit")).otherwise(F.least("exit", F.date_sub("_case_date", 1))),
    )
    return intervals.filter(F.col("end") >= F.col("entry")).select("person_id", "entry", "end")


def calendar_blocks(intervals: DataFrame) -> DataFrame:
    """``(level, block, person_id)``: the largest blocks of ``2 ** level`` days that make up each person's interval."""
    day, last = _day_number(F.col("entry")), _day_number(F.col("end"))

    def of_level(level):
        length = F.pow(F.lit(2), level).cast("long")
        # The first and the last whole block of this length inside the interval; those whose parent fits too are left out.
        first, final = F.ceil(day / length), F.floor((last + 1) / length) - 1
        whole = first <= final
        return F.array(
            F.when(whole & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block"))),
            F.when(whole & (final % 2 == 0), F.struct(level.alias("level"), final.alias("block"))),
        )

    blocks = F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level)))
    return intervals.select("person_id", F.inline(blocks)).select("level", "block", "person_id")


def _day_number(date: Column) -> Column:
    return F.unix_date(date) + FIRST_DAY


def block_positions(members: DataFrame, seed: int, parts: int = 64) -> DataFrame:
    """``members`` with ``pos``, counting from 0 in each block."""
    part = F.pmod(F.xxhash64(F.lit(seed), "person_id"), F.lit(parts))
    return number_in_groups(members, ["level", "block"], part, ["person_id"], "pos")


def distinct_ranks(key: Column, size: Column, k: int, seed: int) -> Column:
    """``min(k, size)`` distinct numbers below ``size``, uniform over all such sets and fixed by ``key`` (Floyd's method)."""

    def pick(chosen, last):
        drawn = F.pmod(F.xxhash64(F.lit(seed), key, last), last + 1)
        return F.concat(chosen, F.array(F.when(F.array_contains(chosen, drawn), last).otherwise(drawn)))

    return F.aggregate(F.sequence(F.greatest(size - k, F.lit(0)), size - 1), F.array().cast("array<long>"), pick)


def risk_set_controls(
    person: DataFrame, visit_occurrence: DataFrame, cases: DataFrame, ws: Workspace, k: int = 4, seed: int = 42
) -> DataFrame:
    """``(case_person_id, index_date, control_person_id, control_rank)`` for every case.

    Each case gets ``min(k, risk set size)`` distinct controls, uniformly
    without replacement from its risk set.
    """
    intervals = at_risk_intervals(person, visit_occurrence, cases)
    members = ws.write(block_positions(calendar_blocks(intervals), seed), "block_members")
    sizes = members.groupBy("level", "block").agg(F.count(F.lit(1)).alias("n"))
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    holding = F.transform(levels, lambda l: F.struct(l.alias("level"), F.floor(_day_number(F.col("t")) / F.pow(F.lit(2), l)).alias("block")))
    days = cases.filter(F.col("index_date").isNotNull()).select(F.col("index_date").alias("t")).distinct()
    # One row for each day: its blocks in order, and how many persons stand before each.
    blocks = days.select("t", F.inline(holding)).join(sizes, ["level", "block"])
    before = Window.partitionBy("t").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    risk = placed.groupBy("t").agg(F.sum("n").alias("size"), F.collect_list(F.struct("level", "block", "start", "n")).alias("blocks"))
    wanted = cases.select(F.col("person_id").alias("case_person_id"), F.col("index_date").alias("t")).join(risk, "t")
    picked = wanted.select(
        "case_person_id", "t", "blocks", F.posexplode(distinct_ranks(F.col("case_person_id"), F.col("size"), k, seed)).alias("turn", "rank")
    )
    block = F.filter("blocks", lambda b: (b["start"] <= F.col("rank")) & (F.col("rank") < b["start"] + b["n"]))[0]
    found = picked.withColumn("at", block).select(
        "case_person_id", "t", "turn", F.col("at.level").alias("level"), F.col("at.block").alias("block"), (F.col("rank") - F.col("at.start")).alias("pos")
    )
    return found.join(members, ["level", "block", "pos"]).select(
        "case_person_id", F.col("t").alias("index_date"), F.col("person_id").alias("control_person_id"), (F.col("turn") + 1).alias("control_rank")
    )
