"""Device telemetry: land MQTT payloads byte for byte, parse them strictly, find redeliveries.

Parsing uses Spark's variant type, which keeps each JSON value's own type, so a number written as
a string is told apart from a number, and an integer from a decimal, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import utf8_text
from lakestrata.lake.catalog import new_folder
from lakestrata.sources.files import read_input
from lakestrata.streaming.sources import file_stream, run_available
from lakestrata.workspace import new_run_folder, session_conf, utc_job

PAYLOAD_COLUMNS = ["flow_id", "received_at", "topic", "qos", "duplicate", "payload"]
# The reading's time: an ISO instant with milliseconds and a Z zone.
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


def land_payloads(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Land payload messages as Parquet partitioned by the UTC date they were received."""
    landed = stream.select(*PAYLOAD_COLUMNS, F.to_date("received_at").alias("received_date"))
    # Ranges of (date, flow_id) of equal size: quiet days share a task and a busy one is spread over several.
    tasks = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    landed = landed.repartitionByRange(tasks, "received_date", "flow_id")
    writer = landed.writeStream.format("parquet").option("path", out).partitionBy("received_date")
    run_available(writer, checkpoint)


@utc_job
def device_payload_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the device messages from a drop stream into a lake table, payloads intact."""
    root = new_run_folder(spark, "device_payload_landing")
    out = f"{root}/device_payloads"
    land_payloads(file_stream(spark, folder, "device_payloads"), out, new_folder(f"{root}/_checkpoints/devices"))
    schema = read_input(spark, folder, "device_payloads").select(*PAYLOAD_COLUMNS, F.lit(None).cast("date").alias("received_date")).schema
    return spark.read.schema(schema).parquet(out)


DEVICE_PAYLOAD_LANDING_SQL = """
SELECT flow_id, received_at, topic, qos, duplicate, payload, CAST(received_at AS DATE) AS received_date
FROM device_payloads
"""


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def parse_payloads(df: DataFrame) -> DataFrame:
    """Typed readings: device, event_time, temp and hum, with ``valid`` false for unusable payloads."""
    text = utf8_text(F.col("payload"))
    # A mark that the text cannot know of stands behind it in one array, so anything but one whole value shifts or hides it.
    mark = F.xxhash64("payload")
    with session_conf(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):  # the last of equal keys counts
        whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
        # Exploding a single element keeps Spark from parsing the text again for every column taken from it.
        df = df.select("flow_id", "payload", "received_at", F.explode(F.array(whole)).alias("_whole"))
    second, third = (F.variant_get("_whole", f"$[{i}]", "variant") for i in (1, 2))
    one = (F.try_variant_get("_whole", "$[1]", "bigint") == mark) & second.isNotNull() & third.isNull()
    doc = F.when(one, F.variant_get("_whole", "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))
    device = F.when(_json_type(doc, "$.device") == "STRING", F.variant_get(doc, "$.device", "string"))
    ts_text = F.when(_json_type(doc, "$.ts") == "STRING", F.variant_get(doc, "$.ts", "string"))
    event_time = F.when(ts_text.rlike(TS_TEXT), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    temp = F.when(_json_type(doc, "$.temp").rlike(NUMBER_TYPES), F.variant_get(doc, "$.temp", "double"))
    # The variant type drops trailing zeros, so only the number's own text tells 45 from 45.0.
    is_integer = _json_type(doc, "$.hum").rlike(INTEGER_TYPES) & F.from_json(text, "hum string")["hum"].rlike(r"^-?[0-9]+\z")
    hum = F.when(is_integer, F.try_variant_get(doc, "$.hum", "int"))
    parsed = df.select("flow_id", "payload", "received_at", is_object.alias("_obj"), device.alias("device"),
                       event_time.alias("event_time"), temp.alias("temp"), hum.alias("hum"))
    valid = F.col("_obj") & F.col("device").isNotNull() & F.col("event_time").isNotNull()
    return parsed.select(
        "flow_id", "payload", "received_at", F.coalesce(valid, F.lit(False)).alias("valid"),
        *[F.when(valid, F.col(c)).alias(c) for c in ["device", "event_time", "temp", "hum"]])


@utc_job
def device_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse payloads into readings; invalid payloads are quarantined with their flow_id and bytes."""
    parsed = parse_payloads(read_input(spark, folder, "device_payloads"))
    out = new_run_folder(spark, "device_payload_parse")
    staged = f"{out}/parsed"
    parsed.write.parquet(staged)
    result = spark.read.parquet(staged)
    result.filter(~F.col("valid")).select("flow_id", "received_at", "payload").write.parquet(f"{out}/quarantine")
    return result.select("flow_id", "valid", "device", "event_time", "temp", "hum")


DEVICE_PARSE_SQL = r"""
WITH d AS (SELECT flow_id, received_at, try(decode(payload)) AS txt FROM device_payloads),
j AS (SELECT flow_id, received_at, txt,
             coalesce(try(json_valid(txt)), false) AND try(json_type(txt)) = 'OBJECT' AS obj FROM d),
f AS (SELECT flow_id, received_at,
             CASE WHEN obj AND json_type(txt, '$.device') = 'VARCHAR' THEN json_extract_string(txt, '$.device') END AS device,
             CASE WHEN obj AND json_type(txt, '$.ts') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(txt, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                  THEN try(strptime(json_extract_string(txt, '$.ts'), '%Y-%m-%dT%H:%M:%S.%gZ')) END AS event_time,
             CASE WHEN obj AND json_type(txt, '$.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN json_extract(txt, '$.temp')::DOUBLE END AS temp,
             CASE WHEN obj AND json_type(txt, '$.hum') IN ('BIGINT', 'UBIGINT')
                  THEN try(json_extract(txt, '$.hum')::INTEGER) END AS hum,
             obj FROM j),
v AS (SELECT *, coalesce(obj AND device IS NOT NULL AND event_time IS NOT NULL, false) AS valid FROM f)
"""

DEVICE_PAYLOAD_PARSE_SQL = DEVICE_PARSE_SQL + """
SELECT flow_id, valid, CASE WHEN valid THEN device END AS device, CASE WHEN valid THEN event_time END AS event_time,
       CASE WHEN valid THEN temp END AS temp, CASE WHEN valid THEN hum END AS hum FROM v
"""


@utc_job
def device_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages seen under two or more flow ids: same topic and the same payload bytes."""
    msgs = read_input(spark, folder, "device_payloads")
    groups = msgs.groupBy("topic", "payload").agg(
        F.count(F.lit(1)).alias("copies"), F.sum(F.when(F.col("duplicate"), 1).otherwise(0)).cast("bigint").alias("flagged"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return groups.filter(F.col("copies") >= 2)


DEVICE_REDELIVERIES_SQL = """
SELECT topic, payload, count(*) AS copies, count(*) FILTER (WHERE duplicate) AS flagged,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM device_payloads GROUP BY topic, payload HAVING count(*) >= 2
"""


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per device, the reading with the latest event time, then latest receipt, then smallest flow_id.

    A grouped minimum over (negated times, flow_id) keeps map-side partial aggregation, so a device
    sending most messages is reduced on every executor before the shuffle.
    """
    order = F.struct((-F.unix_micros("event_time")).alias("a"), (-F.unix_micros("received_at")).alias("b"),
                     F.col("flow_id").alias("flow_id"), F.col("event_time").alias("event_time"),
                     F.col("temp").alias("temp"), F.col("hum").alias("hum"))
    best = readings.filter("valid").groupBy("device").agg(F.min(order).alias("r"))
    return best.select("device", "r.event_time", "r.temp", "r.hum", "r.flow_id")


@utc_job
def device_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid reading of each device."""
    return latest_readings(parse_payloads(read_input(spark, folder, "device_payloads")))


DEVICE_LATEST_READING_SQL = DEVICE_PARSE_SQL + """
SELECT device, event_time, temp, hum, flow_id FROM (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY event_time DESC, received_at DESC, flow_id ASC) AS rn
  FROM v WHERE valid) WHERE rn = 1
"""


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Per device and UTC hour: distinct readings, mean and range of temperature, mean humidity.

    A redelivered message carries the same reading, so readings equal in device, time, temperature
    and humidity count once.
    """
    distinct = readings.filter("valid").select("device", "event_time", "temp", "hum").distinct()
    return distinct.groupBy("device", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("hum").alias("mean_hum"))


@utc_job
def device_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly telemetry per device from the valid parsed payloads."""
    return hourly_readings(parse_payloads(read_input(spark, folder, "device_payloads")))


DEVICE_HOURLY_READINGS_SQL = DEVICE_PARSE_SQL + """
SELECT device, date_trunc('hour', event_time) AS hour, count(*) AS readings, avg(temp) AS mean_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(hum) AS mean_hum
FROM (SELECT DISTINCT device, event_time, temp, hum FROM v WHERE valid) GROUP BY 1, 2
"""
