"""Reading the source tables of a data folder.

A data folder holds one Parquet table per name, stored as ``<name>.parquet``
(a file or a folder of part files). Only the columns a job touches are read:
Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CODED_EVENT_TABLES = ("person", "visit_occurrence", "condition_occurrence", "measurement", "concept", "concept_ancestor")
RAW_EXTRACT_TABLES = ("patients", "admissions", "d_icd_diagnoses", "diagnoses_icd", "labevents")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Lazy access to the tables of one data folder by attribute or key.

    ``given`` holds tables from elsewhere, such as those of a vocabulary store, that take the place of the folder's.
    """

    def __init__(self, spark: SparkSession, source_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = dict(given or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
