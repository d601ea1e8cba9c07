"""Parquet inputs, sinks and file-backed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` kept in ``folder`` (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; ``mode`` is one of append, overwrite, ignore, errorifexists."""
    df.write.mode(mode).parquet(path)


def file_backed_view(spark: SparkSession, view: str, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Expose files to SQL under a session name, as ``CREATE TEMPORARY VIEW … USING``.

    With a known ``schema`` Spark need not find it in the files, which for text files is a pass over them.
    """
    opts = {"path": path, **(options or {})}
    rendered = ", ".join(f"`{k}` '{_quote(v)}'" for k, v in opts.items())
    columns = f" ({schema.toDDL()})" if schema else ""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}`{columns} USING {fmt} OPTIONS ({rendered})")
    return spark.table(view)


def path_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files by location, bypassing the catalog: ``SELECT * FROM parquet.`path```."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
