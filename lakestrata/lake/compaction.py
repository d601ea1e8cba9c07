"""Table upkeep: file statistics per partition, compaction, and writes with bounded files.

File facts come from the scan's ``_metadata`` column, aggregated on the executors into one row per
partition, so the Spark driver only ever sees a partition list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import TableSpec
from lakestrata.lake.writes import WriteResult, append, partition_filter, rewrite_partitions

TARGET_FILE_BYTES = 128 * 1024 * 1024
#: What a Parquet file holds besides data, roughly; files that are joined save it.
FILE_OVERHEAD = 4096


def partition_files(lake: Lake, spec: TableSpec, only: list[tuple] | None = None) -> DataFrame:
    """Per partition of a table, or of the partitions in ``only``: data files, their bytes and rows."""
    t = lake.spark.table(lake.table_name(spec))
    if only is not None:
        t = t.filter(partition_filter(spec, only))
    per_file = t.groupBy(*spec.partitioned_by, F.col("_metadata.file_path").alias("file")).agg(
        F.max(F.col("_metadata.file_size")).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*spec.partitioned_by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))


def files_needed(bytes_: int, rows: int, target_bytes: int, max_records: int | None) -> int:
    by_size = math.ceil(bytes_ / target_bytes) if bytes_ else 1
    by_rows = math.ceil(rows / max_records) if max_records else 1
    return max(1, by_size, by_rows)


def compact(lake: Lake, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES, max_records: int | None = None,
            only: list[tuple] | None = None) -> WriteResult:
    """Rewrite partitions holding at least two files more than their size needs as few large files.

    Rows are unchanged. A partition of ``b`` bytes is rewritten as at most ``ceil(b / target_bytes)``
    files (more only if ``max_records`` demands it); partitions already well laid out are left
    alone. The compaction is recorded in the table history.
    """
    plan, total = [], 0
    for r in partition_files(lake, spec, only).collect():  # one row per partition
        data = max(int(r["bytes"]) - int(r["files"]) * FILE_OVERHEAD, 0)
        k = files_needed(data, int(r["rows"]), target_bytes, max_records)
        if r["files"] > k + 1:
            plan.append((*(r[c] for c in spec.partitioned_by), total, k))
            total += k
    if not plan:
        return WriteResult()
    affected = [p[:-2] for p in plan]
    files = lake.spark.createDataFrame(plan, [*spec.partitioned_by, "_first", "_files"])
    scope = lake.table(spec).filter(partition_filter(spec, affected))
    # One row per rewritten partition: a broadcast of the plan is bounded by the partition count.
    # Rows are dealt round-robin within each input split, so repeated identical rows, however
    # many, spread evenly over a partition's output files, and each file is one task.
    nth = F.col("_first") + F.pmod(F.monotonically_increasing_id(), F.col("_files"))
    laid = scope.join(F.broadcast(files), list(spec.partitioned_by)).withColumn("_file", nth.cast("int"))
    return rewrite_partitions(lake, spec, laid, affected, "OPTIMIZE", WriteResult(), "_file", total, max_records)


def sized_append(lake: Lake, spec: TableSpec, df: DataFrame, max_records_per_file: int, max_files: int,
                 target_bytes: int = TARGET_FILE_BYTES) -> WriteResult:
    """Append with at most ``max_records_per_file`` rows per file, then compact any partition that
    got rows and now holds more than ``max_files`` files."""
    result = append(lake, spec, df, max_records_per_file=max_records_per_file)
    crowded = [tuple(r[c] for c in spec.partitioned_by)
               for r in partition_files(lake, spec, result.partitions).filter(F.col("files") > max_files).collect()]
    if crowded:
        compact(lake, spec, target_bytes, max_records_per_file, only=crowded)
    return result
