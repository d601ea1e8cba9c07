"""Message topics: consume with checkpoints, decode, report offsets and latency, expire old records.

The consumer decodes keys and values without ever stopping on a bad record: a null value or
invalid UTF-8 is marked in an ``error`` column and the record is kept. Each micro-batch is landed
idempotently: records are keyed by (topic, partition, offset), and a batch inserts only keys absent
from the table within its own offset ranges, so a replayed batch or a redelivered copy adds nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import is_valid_utf8, utf8_text
from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import ColumnSpec, TableSpec
from lakestrata.lake.writes import append, delete_rows, drop_partitions
from lakestrata.sources.files import read_input
from lakestrata.streaming.sources import file_stream, run_available
from lakestrata.workspace import path_exists, utc_job

RECORD_KEY = ["topic", "partition", "offset"]

CONSUMED = TableSpec(
    layer="bronze",
    name="messages",
    columns=(
        ColumnSpec("topic", "STRING"),
        ColumnSpec("partition", "INT"),
        ColumnSpec("offset", "BIGINT"),
        ColumnSpec("timestamp", "TIMESTAMP"),
        ColumnSpec("key_text", "STRING"),
        ColumnSpec("value_text", "STRING"),
        ColumnSpec("error", "STRING"),
    ),
    partitioned_by=("topic", "partition"),
    comment="Decoded records of the message topics, one per topic, partition and offset.",
)

LANDED = TableSpec(
    layer="bronze",
    name="topic_records",
    columns=(
        ColumnSpec("key", "BINARY"),
        ColumnSpec("value", "BINARY"),
        ColumnSpec("topic", "STRING"),
        ColumnSpec("partition", "INT"),
        ColumnSpec("offset", "BIGINT"),
        ColumnSpec("timestamp", "TIMESTAMP"),
        ColumnSpec("landed_month", "DATE", nullable=False, generated="TRUNC(CAST(`timestamp` AS DATE), 'MM')"),
    ),
    partitioned_by=("landed_month",),
    comment="Raw records as landed from the broker, partitioned by the month of their broker time.",
)

RETENTION_HOURS = 168
REPLAY_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)  # the time at which recorded topics are replayed


def decode_messages(df: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 and mark bad records instead of failing on them.

    key_text is ``Null`` for a missing key; value_text is null for a missing or undecodable value.
    """
    key, value = F.col("key"), F.col("value")
    bad_bytes = (key.isNotNull() & ~is_valid_utf8(key)) | (value.isNotNull() & ~is_valid_utf8(value))
    error = F.when(value.isNull(), F.lit("null value")).when(bad_bytes, F.lit("invalid utf-8"))
    return df.select("topic", "partition", "offset", "timestamp",
                     F.when(key.isNull(), F.lit("Null")).otherwise(utf8_text(key)).alias("key_text"),
                     utf8_text(value).alias("value_text"), error.alias("error"))


def offset_ranges_filter(ranges: list) -> F.Column:
    """Rows within each (topic, partition)'s offset range; one term per topic partition."""
    terms = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
             & F.col("offset").between(r["lo"], r["hi"]) for r in ranges]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


RANGE_SCHEMA = "topic string, partition int, lo bigint, hi bigint, batch bigint"


def land_batch(lake: Lake, spec: TableSpec, batch: DataFrame, ranges_path: str, number: int) -> int:
    """Insert a micro-batch's records whose (topic, partition, offset) the table does not hold yet.

    The offset ranges of every batch are kept in ``ranges_path``, one row per topic partition. They are written before the
    records, so a batch that is tried again finds its own. Records in new ranges, the usual case, are appended without a
    look at the table; otherwise only the overlapping offsets of the batch's own topic partitions are read.
    """
    spark = lake.spark
    records = batch.dropDuplicates(RECORD_KEY).persist()
    try:
        ranges = records.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        ranges = ranges.collect()  # one row per topic partition in the batch
        if not ranges:
            return 0
        mine, seen = spark.createDataFrame(ranges, "topic string, partition int, lo bigint, hi bigint"), []
        if path_exists(spark, ranges_path):
            landed = spark.read.schema(RANGE_SCHEMA).parquet(ranges_path).alias("r")
            met = landed.join(F.broadcast(mine.alias("m")), F.expr("r.topic = m.topic AND r.partition = m.partition AND r.lo <= m.hi AND r.hi >= m.lo"))
            seen = met.groupBy("m.topic", "m.partition").agg(F.min(F.greatest("r.lo", "m.lo")).alias("lo"),
                                                             F.max(F.least("r.hi", "m.hi")).alias("hi")).collect()
        mine.withColumn("batch", F.lit(number).cast("bigint")).coalesce(1).write.mode("append").parquet(ranges_path)
        if seen:
            spark.catalog.refreshTable(lake.table_name(spec))  # earlier batches were written by the stream's own session
            held = lake.table(spec).filter(offset_ranges_filter(seen)).select(*RECORD_KEY)
            return append(lake, spec, records.join(held, RECORD_KEY, "left_anti"), operation="STREAMING UPDATE").rows_inserted
        return append(lake, spec, records, operation="STREAMING UPDATE").rows_inserted
    finally:
        records.unpersist()


def consume(lake: Lake, source: DataFrame, group: str) -> None:
    """Run the consumer group ``group`` over everything available, resuming from its checkpoint."""
    lake.create_layers(("bronze",))
    lake.create_table(CONSUMED)
    decoded, ranges = decode_messages(source), f"{lake.root}/_offsets/{CONSUMED.name}"
    writer = decoded.writeStream.foreachBatch(lambda batch, number: land_batch(lake, CONSUMED, batch, ranges, number))
    run_available(writer, f"{lake.root}/_checkpoints/consumer-{group}")
    lake.spark.catalog.refreshTable(lake.table_name(CONSUMED))


@utc_job
def message_consumer(spark: SparkSession, folder: str, group: str = "lab") -> DataFrame:
    """Consume the landed topics as a stream from the earliest record and return the decoded records."""
    lake = Lake.fresh(spark, "message_consumer")
    consume(lake, file_stream(spark, folder, "topic_messages"), group)
    return lake.table(CONSUMED)


MESSAGE_CONSUMER_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp",
       CASE WHEN key IS NULL THEN 'Null' ELSE try(decode(key)) END AS key_text,
       try(decode(value)) AS value_text,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN (key IS NOT NULL AND try(decode(key)) IS NULL) OR try(decode(value)) IS NULL THEN 'invalid utf-8'
       END AS error
FROM topic_messages
"""


@utc_job
def topic_offset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct offsets held, their range, gaps and redelivered copies."""
    msgs = read_input(spark, folder, "topic_messages")
    per = msgs.groupBy("topic", "partition").agg(
        F.countDistinct("offset").alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("_rows"))
    return per.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                      (F.col("_rows") - F.col("records")).alias("repeated"))


TOPIC_OFFSET_REPORT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM topic_messages GROUP BY topic, "partition"
"""

# Send-time layouts written by the two producers, as regexes over the text after the last ' at '.
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\.([0-9]{6})\z"
_YEAR_FIRST = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9]):([0-9]{3})\z"


def send_time(text: F.Column) -> F.Column:
    """The send time written after the last `` at `` of a message, in either producer's layout, UTC."""
    tail = F.when(F.instr(text, " at ") > 0, F.substring_index(text, " at ", -1))

    def part(pattern: str, i: int) -> F.Column:
        return F.regexp_extract(tail, pattern, i).cast("int")

    def seconds(pattern: str, whole: int, frac: int, scale: float) -> F.Column:
        whole_s = F.regexp_extract(tail, pattern, whole).cast("decimal(16,6)")
        return (whole_s + F.regexp_extract(tail, pattern, frac).cast("decimal(16,6)") / F.lit(scale)).cast(
            "decimal(16,6)")

    day_first = F.try_make_timestamp(part(_DAY_FIRST, 3), part(_DAY_FIRST, 2), part(_DAY_FIRST, 1),
                                     part(_DAY_FIRST, 4), part(_DAY_FIRST, 5), seconds(_DAY_FIRST, 6, 7, 1e6),
                                     F.lit("UTC"))
    year_first = F.try_make_timestamp(part(_YEAR_FIRST, 1), part(_YEAR_FIRST, 2), part(_YEAR_FIRST, 3),
                                      part(_YEAR_FIRST, 4), part(_YEAR_FIRST, 5), seconds(_YEAR_FIRST, 6, 7, 1e3),
                                      F.lit("UTC"))
    return (F.when(tail.rlike(_DAY_FIRST), day_first).when(tail.rlike(_YEAR_FIRST), year_first))


@utc_job
def message_send_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, parsed send times, and the least, greatest and mean delay to the broker."""
    sent = send_time(utf8_text(F.col("value")))
    micros = F.unix_micros("timestamp") - F.unix_micros(sent)
    # Redelivered copies are dropped once the message has shrunk to its delay.
    rows = read_input(spark, folder, "topic_messages").select(*RECORD_KEY, micros.alias("_us")).dropDuplicates(RECORD_KEY)
    rows = rows.withColumn("latency_ms", F.col("_us") / F.lit(1000.0))
    # The mean of exact microseconds, divided once, is the same whatever order rows are added in.
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count("latency_ms").alias("parsed"),
        F.min("latency_ms").alias("min_latency_ms"), F.max("latency_ms").alias("max_latency_ms"),
        (F.avg("_us") / F.lit(1000.0)).alias("mean_latency_ms"),
        F.sum(F.when(F.col("latency_ms") < 0, 1).otherwise(0)).cast("bigint").alias("negative"))


MESSAGE_SEND_LATENCY_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages),
t AS (SELECT topic, "timestamp",
             CASE WHEN strpos(try(decode(value)), ' at ') > 0
                  THEN regexp_extract(try(decode(value)), '.* at (.*)$', 1) END AS tail FROM r),
p AS (SELECT topic, "timestamp",
        CASE WHEN regexp_full_match(tail, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
               THEN try(strptime(tail, '%d/%m/%Y %H:%M:%S.%f'))
             WHEN regexp_full_match(tail, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
               THEN try(strptime(tail, '%Y/%m/%d %H:%M:%S:%g')) END AS sent FROM t),
l AS (SELECT topic, epoch_us("timestamp") - epoch_us(sent) AS us, (epoch_us("timestamp") - epoch_us(sent)) / 1000.0 AS latency_ms
      FROM p)
SELECT topic, count(*) AS records, count(latency_ms) AS parsed, min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms, avg(us) / 1000.0 AS mean_latency_ms,
       count(*) FILTER (WHERE latency_ms < 0) AS negative
FROM l GROUP BY topic
"""


def expire_records(lake: Lake, spec: TableSpec, now: dt.datetime, retention_hours: int = RETENTION_HOURS) -> None:
    """Delete landed records whose broker time is older than the retention, decided per row.

    Months that lie wholly before the limit are dropped by their name; only the month that holds the limit is read.
    """
    limit = now - dt.timedelta(hours=retention_hours)
    month = limit.astimezone(dt.timezone.utc).date().replace(day=1)
    drop_partitions(lake, spec, F.col("landed_month") < F.lit(month))
    delete_rows(lake, spec, (F.col("timestamp") < F.lit(limit).cast("timestamp")) & (F.col("landed_month") == F.lit(month)))


@utc_job
def message_retention(spark: SparkSession, folder: str, now: dt.datetime = REPLAY_TIME,
                      retention_hours: int = RETENTION_HOURS) -> DataFrame:
    """Land the topics' records, delete those older than the retention at ``now``, and return what is kept.

    The records are a recording, so the clock is part of the replay and not read from the machine.
    """
    lake = Lake.fresh(spark, "message_retention")
    lake.create_layers(("bronze",))
    lake.create_table(LANDED)
    append(lake, LANDED, read_input(spark, folder, "topic_messages"))
    expire_records(lake, LANDED, now, retention_hours)
    return lake.table(LANDED).select(*[c for c in LANDED.column_names if c != "landed_month"])


# The same result in plain SQL, with the clock as a parameter (str.format(now=…)).
MESSAGE_RETENTION_SQL_TEMPLATE = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_messages
WHERE "timestamp" >= TIMESTAMPTZ '{now}' - INTERVAL 168 HOUR
"""


# Message layouts of the two lab producers, as they appear in the landed topics.
KEYED_KEY = "msg-key {n}"
KEYED_VALUE = "payload {n} at {time}"
KEYED_TIME = "dd/MM/yyyy HH:mm:ss.SSSSSS"
UNKEYED_VALUE = "Test message: {n}  sent at {time}"
UNKEYED_TIME = "yyyy/MM/dd HH:mm:ss:SSS"


def _fill(template: str, n: F.Column, time_text: F.Column) -> F.Column:
    pieces = []
    rest = template
    while rest:
        i = rest.find("{")
        if i < 0:
            pieces.append(F.lit(rest))
            break
        if i:
            pieces.append(F.lit(rest[:i]))
        j = rest.index("}", i)
        pieces.append(n.cast("string") if rest[i + 1:j] == "n" else time_text)
        rest = rest[j + 1:]
    return F.concat(*pieces)


def compose_messages(df: DataFrame, number: str, sent_at: str, keyed: bool = True,
                     key_template: str = KEYED_KEY, value_template: str | None = None,
                     time_layout: str | None = None) -> DataFrame:
    """Build topic records from a frame: a numbered key (or none) and a numbered, timed value, as bytes."""
    value_template = value_template or (KEYED_VALUE if keyed else UNKEYED_VALUE)
    time_layout = time_layout or (KEYED_TIME if keyed else UNKEYED_TIME)
    n, when = F.col(number), F.date_format(F.col(sent_at), time_layout)
    key = F.encode(_fill(key_template, n, when), "UTF-8") if keyed else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.encode(_fill(value_template, n, when), "UTF-8").alias("value"))


def publish(records: DataFrame, topic: str, out: str | None = None, kafka_servers: str | None = None,
            options: dict[str, str] | None = None) -> int:
    """Send records to a topic and return how many were delivered.

    With ``kafka_servers`` the records go to Kafka through Spark's connector; otherwise they are
    appended to ``out`` as a Parquet topic drop. A failed send fails its task, so the count only
    covers a completed write.
    """
    from pyspark.sql import Observation

    obs = Observation(f"publish_{topic}")
    counted = records.withColumn("topic", F.lit(topic)).observe(obs, F.count(F.lit(1)).alias("n"))
    if kafka_servers:
        writer = counted.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    else:
        counted.write.mode("append").parquet(out)
    return int(obs.get["n"])


@utc_job
def topic_hourly_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour of broker time: records (redelivered copies once) and partitions used."""
    msgs = read_input(spark, folder, "topic_messages").dropDuplicates(RECORD_KEY)
    return msgs.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("partition").alias("partitions"))


TOPIC_HOURLY_THROUGHPUT_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records, count(DISTINCT "partition") AS partitions
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages) GROUP BY 1, 2
"""


def consume_kafka(lake: Lake, servers: str, topics: list[str], group: str, max_offsets_per_batch: int = 100_000,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Run the consumer group ``group`` on Kafka topics from the earliest offset, resuming from the
    group's checkpoint; security settings pass through ``options`` (``kafka.security.protocol``, …)."""
    from lakestrata.streaming.sources import kafka_stream

    consume(lake, kafka_stream(lake.spark, servers, topics, max_offsets_per_batch, options), group)
    return lake.table(CONSUMED)


def group_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: its position, the greatest offset held and the records still to read.

    A group reads every partition held of the topics it has commits for. Each record is counted once, under the
    greatest group position at or below its offset, so the work does not grow with the number of groups.
    """
    place = ["topic", "partition"]
    position = commits.groupBy("group_id", *place).agg(F.max(F.struct("committed_at", "next_offset")).alias("last")).select(
        "group_id", *place, "last.next_offset")
    marks = position.groupBy(*place).agg(F.collect_set("next_offset").alias("marks"))  # at most one per group
    passed = F.array_max(F.filter("marks", lambda m: m <= F.col("offset")))
    records = messages.select(*RECORD_KEY).distinct().join(marks, place, "left")
    counted = records.groupBy(*place, passed.alias("mark")).agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("top"))
    held = counted.groupBy(*place).agg(F.max("top").alias("max_offset"), F.collect_list(F.struct("mark", "n")).alias("steps"))
    read = position.select("group_id", "topic").distinct().join(held.select(*place), "topic").select("group_id", *place)
    all_read = read.unionByName(position.select("group_id", *place)).distinct()
    open_steps = F.filter("steps", lambda s: F.col("next_offset").isNull() | (s["mark"] >= F.col("next_offset")))
    lag = F.aggregate(open_steps, F.lit(0).cast("bigint"), lambda total, s: total + s["n"])
    return all_read.join(position, ["group_id", *place], "left").join(held, place, "left").select(
        "group_id", *place, "next_offset", "max_offset", F.coalesce(lag, F.lit(0)).cast("bigint").alias("lag"))


@utc_job
def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group is behind the messages held, per topic partition."""
    return group_lag(read_input(spark, folder, "group_offsets"), read_input(spark, folder, "topic_messages"))


CONSUMER_LAG_SQL = """
WITH p AS (SELECT group_id, topic, "partition", next_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, next_offset DESC) AS rn FROM group_offsets) WHERE rn = 1),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
h AS (SELECT topic, "partition", max("offset") AS max_offset FROM m GROUP BY ALL),
k AS (SELECT g.group_id, h.topic, h."partition" FROM (SELECT DISTINCT group_id, topic FROM p) g JOIN h ON g.topic = h.topic
      UNION SELECT group_id, topic, "partition" FROM p)
SELECT k.group_id, k.topic, k."partition", p.next_offset, h.max_offset,
       (SELECT count(*) FROM m WHERE m.topic = k.topic AND m."partition" = k."partition"
                                 AND (p.next_offset IS NULL OR m."offset" >= p.next_offset)) AS lag
FROM k LEFT JOIN p ON k.group_id = p.group_id AND k.topic = p.topic AND k."partition" = p."partition"
LEFT JOIN h ON k.topic = h.topic AND k."partition" = h."partition"
"""
