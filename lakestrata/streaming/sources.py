"""Stream sources: a drop folder of files, or a Kafka topic through Spark's own connector.

File streams replay a folder from its first file and bound each micro-batch by bytes; Kafka
streams start from the earliest offset for a new consumer group and bound each micro-batch by
offsets. Either way the query's checkpoint is what a consumer group's committed offsets are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def file_stream(spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Stream the Parquet files named ``name.parquet`` (a file or a folder of parts) under ``folder``.

    A batch takes files up to ``max_bytes_per_batch``, and one at least; size it to the cluster.
    """
    path = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_batch))
    if is_folder(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder for files of exactly that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], max_offsets_per_batch: int = 100_000,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset; security options pass through ``options``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", str(max_offsets_per_batch)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(c) for c in KAFKA_COLUMNS])


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; the checkpoint remembers progress."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
