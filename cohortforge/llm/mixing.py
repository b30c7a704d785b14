"""Mixing sources to target weights by repeating their documents.

The tokens of each source are summed, its target over its size is the rate at which its documents repeat, and each document
is taken floor(rate) times plus once more with a probability equal to the fraction, drawn from a hash of its id. A source's draw
is made under several seeds at once, and the seed whose total comes nearest the target is kept, so few and long
documents do not carry a source far off. Reruns give the same mix.

Only sums per source are shuffled, never texts. Rows: null and empty texts have size 0 and are taken like others;
documents without a source are a source of their own, the last. Rows with equal ids are drawn alike. A table
without any token takes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table

SEEDS = 32
MOST_REPEATS = 3
BROADCAST_SOURCES = 10_000
"""Source tables of at most so many rows are broadcast; larger ones are joined by a shuffle."""


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table with one row for each source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn. Targets share the total size by weight; none exceeds
    ``most`` times its source's size, and what is over goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most))
    # The sources at their limit are those with the smallest limit for their weight. One is at its limit if the share
    # that would be left for it and all after it, by weight, is more than it may take.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    shared = weighted.withColumn("share", share)
    at_most = F.col("share") * F.col("weight") >= F.col("most")
    # What is over is settled with the first source below its limit; the shares computed for later ones are smaller.
    level = F.max(F.when(~at_most, F.col("share"))).over(everything)
    target = F.when(at_most, F.col("most")).otherwise(F.least(level * F.col("weight"), F.col("most")))
    return shared.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, id_col: str, seed: Column) -> Column:
    """How often a document is taken: floor(rate), and once more if its draw is below the fraction."""
    draw = F.pmod(F.xxhash64(F.col(id_col), seed), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def _join_sources(docs: DataFrame, sources: DataFrame, source_col: str) -> DataFrame:
    small = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    renamed = sources.withColumnRenamed("source", "__source")
    return docs.join(F.broadcast(renamed) if small else renamed, F.col(source_col).eqNullSafe(F.col("__source"))).drop("__source")


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most: float = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the row."""
    planned = _plan(docs, weights, most, id_col, text_col, source_col)
    new = ("size", "source_size", "target", "copies")
    return planned.select(*[f"`{c}`" for c in docs.columns if c.lower() not in new], *[F.col(f"__{c}").alias(c) for c in new])


def _plan(docs: DataFrame, weights: tuple[float, ...], most: float, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """:func:`plan_mix` with two underscores before the new columns' names."""
    sized = docs.withColumn("__size", count_words(F.col(text_col)))
    small = sized.select(F.col(source_col).alias("source"), F.col(id_col).alias("__id"), F.col("__size").alias("size"))
    targets = source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    # The plan of the sources is a few rows; storing it once keeps the passes below from repeating those above.
    targets = targets.withColumn("rate", rate).checkpoint()
    totals = [F.sum(F.col("size") * _copies(F.col("rate"), "__id", F.lit(i))).alias(f"taken_{i}") for i in range(SEEDS)]
    tried = _join_sources(small, targets, "source").groupBy("source", "target").agg(*totals)
    misses = F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("miss"), F.lit(i).alias("seed")) for i in range(SEEDS)])
    seeds = tried.select(F.col("source").alias("__of"), F.array_min(misses)["seed"].alias("__seed"))
    chosen = targets.join(seeds, F.col("source").eqNullSafe(F.col("__of"))).drop("__of")
    chosen = chosen.select("source", *[F.col(c).alias(f"__{c}") for c in ("source_size", "target", "rate")], "__seed").checkpoint()
    return _join_sources(sized, chosen, source_col).withColumn("__copies", _copies(F.col("__rate"), id_col, F.col("__seed")).cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most: float = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`plan_mix` takes it, numbered from 0 in ``copy``."""
    planned = _plan(docs, weights, most, id_col, text_col, source_col).where("__copies > 0")
    kept = [f"`{c}`" for c in docs.columns if c.lower() != "copy"]
    return planned.select(*kept, F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("copy"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes from it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
