"""The keyword feed: keep posts naming any keyword as a whole word, land them as JSON lines.

Posts are landed by a checkpointed stream into a text sink, one JSON object per line, so a newline
inside a post stays escaped within its line. Each micro-batch writes a folder of its own and replaces it when
replayed, so a restart neither loses nor repeats a post.

A redelivered copy may come in any later batch. So the ids of landed posts are kept apart from the texts, in hash buckets:
a batch looks its posts up in the buckets they fall into and never reads a text again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import FEED_KEYWORDS, mentioned_words, mentions_any
from lakestrata.lake.catalog import new_folder
from lakestrata.operators.identity import number_rows
from lakestrata.sources.files import read_input
from lakestrata.streaming.messages import publish
from lakestrata.streaming.sources import file_stream, run_available
from lakestrata.workspace import new_run_folder, path_exists, utc_job

POST_COLUMNS = ["post_id", "posted_at", "author", "lang", "text", "received_at"]
POST_SCHEMA = ("post_id bigint, posted_at timestamp, author string, lang string, text string, "
               "received_at timestamp")
RECORDS_PER_FILE = 10_000
ID_BUCKETS = 16
# Instants are written with microseconds and their zone, so they read back unchanged.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def matching_posts(posts: DataFrame, keywords: list[str] = FEED_KEYWORDS) -> DataFrame:
    """Posts whose lower-cased text names any keyword as a whole word."""
    return posts.filter(mentions_any(F.col("text"), keywords))


def _index(out: str) -> str:
    return f"{out}_ids"


def _land_batch(batch: DataFrame, number: int, out: str, records_per_file: int) -> None:
    """Write one micro-batch's posts that no other batch has landed, replacing an earlier try of this batch."""
    spark, bucket = batch.sparkSession, F.expr(f"pmod(hash(post_id), {ID_BUCKETS})")
    posts = batch.dropDuplicates(["post_id"]).withColumn("bucket", bucket).persist()
    try:
        buckets = [r["bucket"] for r in posts.select("bucket").distinct().collect()]  # at most ID_BUCKETS
        fresh = posts
        if number and path_exists(spark, _index(out)):
            landed = (spark.read.schema("post_id bigint, batch bigint, bucket int").parquet(_index(out))
                      .where((F.col("batch") != number) & F.col("bucket").isin(buckets)))
            fresh = posts.join(landed, ["bucket", "post_id"], "left_anti")
        lines = fresh.select(F.to_json(F.struct(*POST_COLUMNS), JSON_OPTIONS).alias("value"))
        lines.hint("rebalance").write.mode("overwrite").option("maxRecordsPerFile", str(records_per_file)).text(f"{out}/batch={number}")
        # Ids that were landed before are written again with this batch, which changes nothing and saves a second look.
        ids = posts.select("post_id", "bucket").hint("rebalance", "bucket")
        ids.write.mode("overwrite").partitionBy("bucket").parquet(f"{_index(out)}/batch={number}")
    finally:
        posts.unpersist()


def land_posts(posts: DataFrame, out: str, checkpoint: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Stream matching posts into ``out`` as JSON lines, at most ``records_per_file`` per file."""
    writer = matching_posts(posts).writeStream.foreachBatch(
        lambda batch, number: _land_batch(batch, number, out, records_per_file))
    run_available(writer, checkpoint)


def read_landed_posts(spark: SparkSession, out: str) -> DataFrame:
    """The landed posts read back from their JSON lines."""
    lines = spark.read.schema("value string, batch bigint").text(out)
    return lines.select(F.from_json("value", POST_SCHEMA, JSON_OPTIONS).alias("p")).select("p.*")


@utc_job
def keyword_feed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the feed to posts naming a keyword and land them as rolling JSON-lines files."""
    root = new_run_folder(spark, "keyword_feed_landing")
    out = f"{root}/feed"
    land_posts(file_stream(spark, folder, "feed_posts"), out, new_folder(f"{root}/_checkpoints/feed"))
    return read_landed_posts(spark, out)


def _keyword_sql_pattern() -> str:
    import re

    words = "|".join(re.escape(w) for w in FEED_KEYWORDS)
    return "(^|[^\\p{L}\\p{N}_])(" + words + ")($|[^\\p{L}\\p{N}_])"


KEYWORD_FEED_LANDING_SQL = f"""
SELECT DISTINCT {", ".join(POST_COLUMNS)} FROM feed_posts
WHERE regexp_matches(lower(text), '{_keyword_sql_pattern()}')
"""


@utc_job
def keyword_mentions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and keyword, the number of distinct posts naming the keyword."""
    posts = read_input(spark, folder, "feed_posts")
    hits = posts.select(F.to_date("posted_at").alias("day"), "post_id",
                        F.explode(mentioned_words(F.col("text"))).alias("keyword"))
    return hits.groupBy("day", "keyword").agg(F.countDistinct("post_id").alias("posts"))


KEYWORD_MENTIONS_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT CAST(posted_at AS DATE) AS day, '{w}' AS keyword, count(DISTINCT post_id) AS posts
        FROM feed_posts WHERE regexp_matches(lower(text), '(^|[^\\p{{L}}\\p{{N}}_])({w})($|[^\\p{{L}}\\p{{N}}_])')
        GROUP BY 1""" for w in FEED_KEYWORDS)


LATE_AFTER_SECONDS = 24 * 3600


def delivery_delay(posts: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of posting: posts, mean and greatest delay to receipt, and posts received late.

    Copies of a post are one post; its delay is received_at minus posted_at.
    """
    once = posts.dropDuplicates(["post_id"])
    micros = F.unix_micros("received_at") - F.unix_micros("posted_at")
    delay = micros / F.lit(1e6)
    # The mean of exact microseconds, divided once, is the same whatever order rows are added in.
    return once.groupBy(F.to_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), (F.avg(micros) / F.lit(1e6)).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.sum(F.when(delay > late_after_seconds, 1).otherwise(0)).cast("bigint").alias("late_posts"))


@utc_job
def feed_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long feed posts took from posting to receipt, per day, and how many arrived a day late."""
    return delivery_delay(read_input(spark, folder, "feed_posts"))


FEED_DELIVERY_DELAY_SQL = """
WITH p AS (SELECT DISTINCT post_id, posted_at, received_at FROM feed_posts),
d AS (SELECT CAST(posted_at AS DATE) AS day, epoch_us(received_at) - epoch_us(posted_at) AS micros,
             (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 AS delay FROM p)
SELECT day, count(*) AS posts, avg(micros) / 1e6 AS mean_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 86400) AS late_posts
FROM d GROUP BY day
"""


POST_TIME = "yyyy/MM/dd HH:mm:ss:SSS"
TOPIC_PARTITIONS = 3


def post_messages(posts: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """One message without key per post, as bytes, dealt evenly over a topic's partitions in the order of post ids.

    The value is a JSON object of the post's columns, nulls included. Offsets count from 0 in each partition, for a new topic.
    """
    times = ("posted_at", "received_at")
    fields = [F.date_format(c, POST_TIME).alias(c) if c in times else F.col(c) for c in POST_COLUMNS]
    once = number_rows(posts.dropDuplicates(["post_id"]).select(*POST_COLUMNS), [F.col("post_id")], "_n", start=0)
    value = F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")
    return once.select((F.col("_n") % partitions).cast("int").alias("partition"), F.expr(f"_n div {partitions}").alias("offset"),
                       F.lit(None).cast("binary").alias("key"), value.alias("value"))


def read_post_messages(records: DataFrame) -> DataFrame:
    """The posts held by a topic's messages, in their types, with each message's place and key."""
    row = F.from_json(F.decode("value", "UTF-8"), "post_id bigint, posted_at string, author string, lang string, text string, received_at string")
    fields = [F.to_timestamp(F.col(f"post.{c}"), POST_TIME).alias(c) if c.endswith("_at") else F.col(f"post.{c}") for c in POST_COLUMNS]
    return records.select("partition", "offset", F.decode("key", "UTF-8").alias("message_key"), row.alias("post")).select(
        "partition", "offset", "message_key", *fields)


@utc_job
def publish_unkeyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every post to a new topic drop, log how many messages were delivered and read the topic back."""
    topic = f"{new_run_folder(spark, 'publish_unkeyed_messages')}/posts"
    delivered = publish(post_messages(read_input(spark, folder, "feed_posts")), "posts", topic)
    logging.getLogger(__name__).info("delivered %d messages to %s", delivered, topic)
    return read_post_messages(spark.read.parquet(topic))


# A broker is free to choose a message's place, so the SQL states only the rest.
PUBLISHED_POSTS_SQL = """
SELECT DISTINCT NULL::VARCHAR AS message_key, post_id, date_trunc('milliseconds', posted_at) AS posted_at, author, lang, text,
       date_trunc('milliseconds', received_at) AS received_at FROM feed_posts
"""
