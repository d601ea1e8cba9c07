"""Writing intermediate results to the shared folder, which cuts lineage and survives a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.workspace import new_run_folder, remove_folder, session_conf, shared_root


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dealt(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt over the shuffle partitions by ``column`` and written; grouping by it then moves no row again.

    The rows are written once before they are dealt, so that a task that runs again deals the same ones.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    folder = new_run_folder(spark, "to_deal")
    df.write.parquet(folder)
    try:
        with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):  # a checkpoint of an adaptive plan forgets how it is dealt
            return spark.read.schema(df.schema).parquet(folder).repartition(shuffle_partitions(spark), column).sortWithinPartitions(column).checkpoint()
    finally:
        remove_folder(spark, folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
