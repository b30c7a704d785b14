"""Staged tables: named results written once and read back by later stages.

A :class:`Workspace` is a folder of Parquet tables. Writing a stage cuts the
lineage of everything below it, lets a later stage be rerun alone, and means a
lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .session import new_run_id, shared_folder


class Workspace:
    """A folder of staged Parquet tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str, made: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders of tables that did not exist before this workspace, or one it is part of, wrote them.
        self._made = made if made is not None else []

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, root: str | None = None) -> "Workspace":
        """A new, empty workspace under ``root`` (default: the session's shared folder)."""
        base = (root or shared_folder(spark)).rstrip("/")
        return cls(spark, f"{base}/cohortforge/{new_run_id(name)}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return the stored table."""
        if not self.exists(table):
            self._made.append(self.path(table))
        df.write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def write_lines(self, lines: DataFrame, table: str) -> None:
        """Replace ``table`` with rows that are given as JSON objects, for tables with far more columns than values in a row."""
        if not self.exists(table):
            self._made.append(self.path(table))
        lines.write.mode("overwrite").text(self.path(table))

    def read_lines(self, table: str, schema: StructType) -> DataFrame:
        """A table written by :meth:`write_lines`; columns that an object doesn't name are null."""
        return self.spark.read.schema(schema).json(self.path(table), mode="FAILFAST")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def sub(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name), self._made)

    def exists(self, table: str) -> bool:
        """Whether there is anything under the table's name."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place)

    def is_finished(self, table: str) -> bool:
        """Whether a write of ``table`` has come to its end, in this run or an earlier one."""
        return self.exists(f"{table}/_SUCCESS")

    def once(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored ``table`` if it is finished; otherwise the rows of ``build()``, written.

        A run that failed goes on where it stopped when it is started again in the same folder. A folder belongs to one
        input: for changed input name another.
        """
        return self.read(table) if self.is_finished(table) else self.write(build(), table)

    def remove_made(self, *keep: str) -> None:
        """Remove the tables that this workspace made, but those in ``keep``. Tables of earlier runs stay."""
        kept = [self.path(table) for table in keep]
        for path in [p for p in self._made if p not in kept]:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
            self._made.remove(path)
