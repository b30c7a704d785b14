"""A versioned store of the nine vocabulary tables, refreshed as one unit.

Layout under the store folder::

    versions/<version>/<table>/        one Parquet table per vocabulary table
    versions/<version>/load_report/    lines read and dropped per file
    commits/version=<version>/         written only after all nine tables

A refresh writes every table of a new version first and records the commit
last; readers take the newest committed version. A failed refresh therefore
never changes what readers see, and the previous version stays readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import VOCABULARY
from ..session import new_run_id
from .delimited import load_lenient, load_strict, path_exists

LENIENT_TABLES = ("concept_synonym",)


def default_file_names() -> dict[str, str]:
    """Vocabulary bundle file names: the upper-case table name with ``.csv``."""
    return {name: f"{name.upper()}.csv" for name in VOCABULARY}


def refresh_vocabulary(
    spark: SparkSession, source_dir: str, store_dir: str, file_names: dict[str, str] | None = None
) -> DataFrame:
    """Load the nine tab-separated vocabulary files as a new version and switch to it.

    A missing file gives an empty table. Any malformed line in a strict table
    raises :class:`~cohortforge.sources.delimited.MalformedInputError` before
    the commit is recorded. Returns ``(table_name, row_count)`` of the new
    current version.
    """
    files = {**default_file_names(), **(file_names or {})}
    store = store_dir.rstrip("/")
    version = new_run_id("v")
    target = f"{store}/versions/{version}"
    report = []
    for name, spec in VOCABULARY.items():
        path = f"{source_dir.rstrip('/')}/{files[name]}"
        out = f"{target}/{name}"
        if not path_exists(spark, path):
            spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(out)
            report.append((name, 0, 0))
        elif name in LENIENT_TABLES:
            result = load_lenient(spark, path, spec, out)
            report.append((name, result.lines_read, result.lines_dropped))
        else:
            load_strict(spark, path, spec, out)
            report.append((name, None, 0))
    spark.createDataFrame(report, "table_name string, lines_read bigint, lines_dropped bigint").write.parquet(
        f"{target}/load_report"
    )
    spark.createDataFrame([(version,)], "committed string").write.parquet(f"{store}/commits/version={version}")
    return row_audit(spark, store_dir)


def current_version(spark: SparkSession, store_dir: str) -> str | None:
    """The newest committed version of the store, or None before the first refresh."""
    try:
        row = spark.read.parquet(f"{store_dir.rstrip('/')}/commits").agg(F.max("version")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return row[0] if row else None


def read_vocabulary_table(spark: SparkSession, store_dir: str, name: str, version: str | None = None) -> DataFrame:
    """Table ``name`` of ``version`` (default: the current one)."""
    version = version or current_version(spark, store_dir)
    if version is None:
        return spark.createDataFrame([], VOCABULARY[name].schema)
    return spark.read.schema(VOCABULARY[name].schema).parquet(f"{store_dir.rstrip('/')}/versions/{version}/{name}")


def load_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines read and dropped per file for the current version."""
    version = current_version(spark, store_dir)
    return spark.read.parquet(f"{store_dir.rstrip('/')}/versions/{version}/load_report")


def row_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored row count of each of the nine tables of the current version (0 when empty)."""
    version = current_version(spark, store_dir)  # once, so a refresh in between can't mix versions
    counts = [
        read_vocabulary_table(spark, store_dir, name, version)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in VOCABULARY
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
