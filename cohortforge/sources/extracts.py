"""Raw hospital extracts: gzipped, quoted CSV files staged as typed Parquet tables.

Each extract has a header, fields quoted with double quotes and inner quotes
doubled. Every column is read as text and cast by name to the declared type,
so codes keep leading zeros and trailing blanks and no inference can change a
value. An unquoted empty field is null; a quoted empty string stays an empty
string. Gzip files cannot be split, so each is read by one task; staging them
once as Parquet makes every later read parallel and column-pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..schemas import RAW_EXTRACTS, TableSpec
from .delimited import MalformedInputError, typed_columns, _unwrap
from ..tables import table_path

EMPTY_TEXT = "\u0001"
"""Marker the CSV reader substitutes for a quoted empty string, mapped back to ``''``."""


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, name: str = "extract") -> DataFrame:
    """Typed rows of one quoted CSV extract, matched to ``schema`` by column name.

    A value that does not parse to its column type fails the read.
    """
    text = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(text.columns)
    raw = {}
    for field in schema.fields:
        if field.name not in present:
            continue
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            raw[field.name] = F.when(col == EMPTY_TEXT, F.lit("")).otherwise(col)
        else:
            raw[field.name] = F.when(col == EMPTY_TEXT, F.lit(None).cast("string")).otherwise(col)
    spec = TableSpec(name, schema, ())
    context = F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in text.columns[:6]])
    cols = typed_columns(raw, spec, strict=True, context=context, date_format="yyyy-MM-dd")
    return text.select(*cols)


def stage_raw_extracts(
    spark: SparkSession, source_dir: str, out_dir: str, tables: list[str] | None = None, suffix: str = ".csv.gz"
) -> DataFrame:
    """Stage each extract ``<source_dir>/<table><suffix>`` as Parquet under ``out_dir``.

    ``out_dir`` is then a data folder that the raw-extract jobs read. Rerunning replaces the staged tables. Returns ``(table_name, row_count)``
    with the number of rows now stored per table.
    """
    names = tables or list(RAW_EXTRACTS)
    counts = []
    for name in names:
        rows = read_csv_extract(spark, f"{source_dir.rstrip('/')}/{name}{suffix}", RAW_EXTRACTS[name], name)
        target = table_path(out_dir, name)
        try:
            rows.write.mode("overwrite").parquet(target)
        except Exception as err:
            _unwrap(err)
            raise
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


__all__ = ["read_csv_extract", "stage_raw_extracts", "MalformedInputError", "EMPTY_TEXT"]
