"""Tab-separated vocabulary files read by column name, strictly or leniently.

Files have a header naming their columns in any order, no quoting (a double
quote is an ordinary character), ``yyyyMMdd`` dates and empty fields for
null. Lines are split in the JVM; a short line is padded with nulls. In
strict mode a line with more fields than the header, a value that does not
parse, or a null in a required column fails the load; in lenient mode long
lines are dropped and counted and unparseable values become null.

Strict checks are evaluated inside the projection that writes the table, so
a failed load writes nothing that readers can see. Only header lines that
recur as data are counted beforehand, which reads each file once more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType, StringType

from ..schemas import TableSpec

MALFORMED = "MALFORMED_INPUT"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


class MalformedInputError(ValueError):
    """A strict load met a line it cannot accept."""


@dataclass
class LoadResult:
    """A loaded table and what the load did with the lines it read."""

    frame: DataFrame
    lines_read: int
    lines_dropped: int


def parse_text(raw: Column, typ: DataType, date_format: str = "yyyyMMdd") -> Column:
    """Parse a text column to ``typ``; null when it does not parse."""
    if isinstance(typ, StringType):
        return raw
    if isinstance(typ, (LongType, IntegerType)):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(typ))
    if isinstance(typ, DoubleType):
        return raw.try_cast(typ)
    if isinstance(typ, DateType):
        parsed = F.try_to_date(raw, date_format)
        if date_format.isalpha():
            return F.when(raw.rlike(f"^[0-9]{{{len(date_format)}}}$"), parsed)
        return parsed
    return raw.try_cast(typ)


def typed_columns(
    raw: dict[str, Column], spec: TableSpec, *, strict: bool, context: Column, date_format: str = "yyyyMMdd",
    extra_problem: Column | None = None,
) -> list[Column]:
    """The declared columns parsed from ``raw`` (name -> text column, absent names are null).

    In strict mode every problem of a line is collected and raised from the
    first column's expression, naming the line.
    """
    parsed, problems = [], []
    if extra_problem is not None:
        problems.append(extra_problem)
    for field in spec.schema.fields:
        text = raw.get(field.name, F.lit(None).cast("string"))
        value = parse_text(text, field.dataType, date_format)
        parsed.append((field.name, value))
        if strict:
            problems.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} does not parse as {field.dataType.simpleString()}")))
            if field.name in spec.required:
                problems.append(F.when(text.isNull(), F.lit(f"{field.name} is required")))
    cols = [v.alias(n) for n, v in parsed]
    if strict and problems:
        message = F.concat_ws("; ", *problems)
        fail = F.raise_error(F.concat(F.lit(f"{MALFORMED} in {spec.name}: "), message, F.lit(" | line: "), context))
        first_name, first_value = parsed[0]
        cols[0] = F.when(message == "", first_value).otherwise(fail.cast(spec.schema.fields[0].dataType)).alias(first_name)
    return cols


def _split_lines(spark: SparkSession, path: str, sep: str) -> tuple[DataFrame | None, list[str]]:
    lines = spark.read.text(path)
    head = lines.first()
    if head is None:
        return None, []
    header = head[0]
    # Each file has one header. Lines equal to it are alike, so any but one per file are data.
    repeated = lines.filter(F.col("value") == F.lit(header)).count() - len(lines.inputFiles())
    body = lines.filter(F.col("value") != F.lit(header))
    if repeated > 0:
        body = body.union(spark.range(repeated).select(F.lit(header).alias("value")))
    body = body.select(
        F.col("value").alias("_line"), F.split(F.col("value"), sep, -1).alias("_f")
    )
    return body, header.split(sep)


def read_delimited(
    spark: SparkSession, path: str, spec: TableSpec, *, strict: bool = True, sep: str = "\t",
    date_format: str = "yyyyMMdd",
) -> tuple[DataFrame, Column]:
    """Parsed rows of a header-first delimited file and the column flagging over-long lines.

    Returns ``(rows, too_long)`` where ``rows`` still carries a ``_too_long``
    flag; strict mode turns over-long lines into a load failure instead.
    """
    body, names = _split_lines(spark, path, sep)
    if body is None:
        empty = spark.createDataFrame([], spec.schema).withColumn("_too_long", F.lit(False))
        return empty, F.col("_too_long")
    width = len(names)
    raw = {}
    for i, name in enumerate(names):
        field = F.get(F.col("_f"), i)
        raw[name] = F.when(field == "", F.lit(None).cast("string")).otherwise(field)
    too_long = F.size("_f") > width
    extra = F.when(too_long, F.lit(f"more than {width} fields")) if strict else None
    cols = typed_columns(raw, spec, strict=strict, context=F.substring("_line", 1, 300), date_format=date_format,
                         extra_problem=extra)
    return body.select(*cols, too_long.alias("_too_long")), F.col("_too_long")


def _unwrap(err: Exception) -> None:
    text = str(err)
    if MALFORMED in text:
        start = text.index(MALFORMED)
        raise MalformedInputError(text[start:start + 600].splitlines()[0]) from None


def load_strict(spark: SparkSession, path: str, spec: TableSpec, out_path: str, **kw) -> DataFrame:
    """Load a delimited file strictly into a Parquet table at ``out_path`` and return it.

    Raises :class:`MalformedInputError` and writes nothing visible if any
    line is malformed.
    """
    rows, _ = read_delimited(spark, path, spec, strict=True, **kw)
    try:
        rows.drop("_too_long").write.mode("overwrite").parquet(out_path)
    except Exception as err:
        _unwrap(err)
        raise
    return spark.read.schema(spec.schema).parquet(out_path)


def load_lenient(spark: SparkSession, path: str, spec: TableSpec, out_path: str, **kw) -> LoadResult:
    """Load a delimited file leniently: drop over-long lines, null unparseable values."""
    rows, too_long = read_delimited(spark, path, spec, strict=False, **kw)
    stats = rows.agg(F.count(F.lit(1)).alias("read"), F.count_if(too_long).alias("dropped")).first()
    rows.filter(~too_long).drop("_too_long").write.mode("overwrite").parquet(out_path)
    return LoadResult(spark.read.schema(spec.schema).parquet(out_path), int(stats["read"]), int(stats["dropped"]))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can list ``path``."""
    try:
        spark.read.text(path).schema
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
