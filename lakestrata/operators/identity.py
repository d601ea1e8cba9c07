"""Consecutive numbering in a global order, without gathering rows into one task.

Rows are range-partitioned on the order, sorted within each partition and numbered locally; a
running sum of the per-partition counts (one small row per partition) gives each partition its
offset. The positioned rows are written once to the shared run folder and read back, which fixes
the numbers and cuts the lineage, so they survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.workspace import new_run_folder


def number_rows(df: DataFrame, order: list[Column], column: str = "row_number", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``column`` numbering rows ``start, start + 1, …`` in ``order``, the same for any partitioning.

    The order should be total (end with a unique key); rows that tie get distinct numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = new_run_folder(spark, "numbering")
    (ranged.withColumn("_pid", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id())
     .write.parquet(staged))
    # Read back, the positions are fixed: a retried task or a lost executor cannot renumber rows.
    positioned = spark.read.parquet(staged)
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over them is tiny and safe to broadcast.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = positioned.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(column, F.lit(start) + F.col("_offset") + local).drop("_pid", "_local", "_offset")

