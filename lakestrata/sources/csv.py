"""CSV scans and sinks that survive awkward text: commas, quotes, tabs, newlines and outer blanks.

Writing quotes the fields that need it, doubles inner quotes, writes an empty string as ``""`` and
a null as an empty field, and keeps leading and trailing blanks (Spark's CSV writer trims them unless
told not to). Reading takes only an unquoted empty field as null, so empty strings come back empty, and binds the declared
schema by position. A quoted field may hold line breaks; large files are still read by many tasks (see ``read_csv_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.sources.records import read_csv_records

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Spark compares every parsed field with the null marker; a marker no text holds leaves only the
# unquoted empty field, which the parser itself reports as null, to read as null.
NULL_MARKER = "\u0000lakestrata:null\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", options: dict[str, str] | None = None) -> None:
    """Write headed CSV that reads back byte for byte."""
    df.write.mode(mode).options(**{**WRITE_OPTIONS, **(options or {})}).csv(path)


def read_csv_typed(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV into a declared schema, binding by position; header names are ignored.

    ``options`` are those of Spark's CSV reader that concern single records, such as ``sep`` or ``nullValue``. A double quote
    inside a field must be doubled.
    """
    schema = ", ".join(f"`{name}` {type_name}" for name, type_name in columns)
    parsed = F.from_csv("record", schema, {**READ_OPTIONS, **(options or {})})
    return read_csv_records(spark, path).select(F.inline(F.array(parsed)))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV taking names from the header and inferring types (one extra pass)."""
    return spark.read.options(header="true", inferSchema="true", escape='"').csv(path)


def same_multiset(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames hold the same rows the same number of times, nulls equal to nulls.

    One aggregation: each row counts +1 on the left and -1 on the right, grouped by all columns,
    and every group must sum to zero. Grouping treats nulls as equal.
    """
    cols = left.columns
    signed = (left.select(*cols, F.lit(1).alias("_side"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_side"))))
    return signed.groupBy(*cols).agg(F.sum("_side").alias("_n")).filter(F.col("_n") != 0).isEmpty()


def cast_like(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with its columns cast, by position, to the names and types of ``like``."""
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, like.schema.fields)])
