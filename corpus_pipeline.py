"""The training corpus from raw documents: reject bad ones, drop near copies, cut repeated passages, drop leaked
benchmark items, and mix the sources to their target weights.

``STAGES`` names the steps in order. Each takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but the last keep
the columns of ``docs``. :func:`run` writes every step's result to a shared folder and reads it back for the next one, so each
step works on what its predecessor kept and can be run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.decontamination import benchmark_matches
from cohortforge.llm.mixing import mix_sources
from cohortforge.llm.quality import fit_line_field, held_out_from_quality, score_quality
from cohortforge.llm.simhash import keep_one_per_group
from cohortforge.llm.substring_dedup import remove_repeats
from cohortforge.staging import Workspace
from cohortforge.tables import read_table

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality is at least ``LEAST_QUALITY``."""
    labels = read_table(spark, source_dir, "labels").where(~held_out_from_quality("doc_id"))
    scored = score_quality(docs, fit_line_field(docs, labels), into="__quality")
    return scored.where(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return keep_one_per_group(docs, shingle=3, bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; ``n_chars`` follows the text."""
    cut = remove_repeats(docs, keep_layout=True)
    changed = F.col("__n_removed") > 0
    return cut.select(*[F.when(changed, F.length("text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_matches(docs, read_table(spark, source_dir, "benchmark"), into="__matches")
    return found.where(F.size("__matches") == 0).drop("__matches")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as often as their source's target asks, numbered in ``copy``."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Apply every stage to the table ``documents`` and keep the last one's table.

    With ``folder``, a run that failed goes on after its last finished stage when it is started again with the same folder; a folder
    belongs to one input. Tables of stages that an earlier run finished are left to the caller. An empty table passes through
    every stage and gives an empty mix.
    """
    workspace = Workspace(spark, folder) if folder else Workspace.fresh(spark, "corpus")
    tables = [f"stage-{n}" for n in range(len(STAGES))]
    finished = max((n + 1 for n, table in enumerate(tables) if workspace.is_finished(table)), default=0)
    docs = workspace.read(tables[finished - 1]) if finished else read_table(spark, source_dir, "documents")
    for table, (_, stage) in list(zip(tables, STAGES))[finished:]:
        docs = workspace.write(stage(spark, docs, source_dir), table)
    workspace.remove_made(tables[-1])
    return docs
