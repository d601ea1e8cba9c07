"""Bronze jobs: load landed files into partitioned bronze tables and keep them up to date.

Each job function takes ``(spark, folder)``, where ``folder`` holds the input Parquet datasets,
builds a fresh lake under the shared root, runs its writes and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, BRONZE_TAGS_STAGING, TableSpec
from lakestrata.lake.writes import (
    WriteResult,
    append,
    delete_rows,
    history,
    merge_rows,
    truncate,
    update_rows,
)
from lakestrata.operators.changes import latest_per_key
from lakestrata.sources.files import read_input
from lakestrata.workspace import utc_job

TAG_FILE_COLUMNS = [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp_event", "int")]
RATING_FILE_COLUMNS = [("userId", "int"), ("movieId", "int"), ("rating", "float"), ("timestamp_event", "int")]
MERGE_KEY = ["userId", "timestamp_event"]


def utc_now() -> dt.datetime:
    """The clock, read once by a job and used for every row it writes."""
    return dt.datetime.now(dt.timezone.utc)


def millis(t: dt.datetime) -> dt.datetime:
    """A time cut to whole milliseconds."""
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def bind_by_position(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Give a landed file's columns the declared names and types, in order; header names are ignored."""
    if len(df.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(t).alias(name) for src, (name, t) in zip(df.columns, columns)])


def stamp_load_time(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Add the load time to every row as ``created_datetime``; one instant for the whole load."""
    return df.withColumn("created_datetime", F.lit(load_time).cast("timestamp"))


def load_to_bronze(lake: Lake, spec: TableSpec, rows: DataFrame, load_time: dt.datetime) -> WriteResult:
    """Create the lake's layers and the table if absent, then append the stamped rows."""
    lake.create_layers()
    lake.create_table(spec)
    # One load time is one partition: tasks write what they read.
    return append(lake, spec, stamp_load_time(rows, load_time), rebalance=False)


def _bronze(spark: SparkSession, folder: str, dataset: str, spec: TableSpec,
            columns: list[tuple[str, str]], load_time: dt.datetime | None) -> DataFrame:
    """Load one landed dataset into a fresh lake's bronze table and return the table."""
    lake = Lake.fresh(spark, f"{spec.name}_to_bronze")
    rows = bind_by_position(read_input(spark, folder, dataset), columns)
    load_to_bronze(lake, spec, rows, load_time or utc_now())
    return lake.table(spec)


@utc_job
def tags_csv_to_bronze(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load a landed tags file into bronze tags, partitioned by load year and month."""
    return _bronze(spark, folder, "movie_tags", BRONZE_TAGS, TAG_FILE_COLUMNS, load_time)


@utc_job
def ratings_csv_to_bronze(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load a landed ratings file into bronze ratings, partitioned by load year and month."""
    return _bronze(spark, folder, "movie_ratings", BRONZE_RATINGS, RATING_FILE_COLUMNS, load_time)


# staged upsert ---------------------------------------------------------------------------


def staged_upsert(lake: Lake, users: list[int], new_tag: str, deleted_user: int,
                  merge_time: dt.datetime) -> None:
    """Stage some users' tags, retag them, delete one user from the target and merge back.

    The staging table is emptied first. The merge matches on (userId, timestamp_event) by plain
    equality; a matched row gets the staged tag and the merge time, and unmatched staged rows are
    inserted with the merge time left null.
    """
    lake.create_table(BRONZE_TAGS_STAGING)
    truncate(lake, BRONZE_TAGS_STAGING)
    chosen = F.col("userId").isin(users)
    append(lake, BRONZE_TAGS_STAGING, lake.table(BRONZE_TAGS).filter(chosen))
    update_rows(lake, BRONZE_TAGS_STAGING, chosen, {"tag": F.lit(new_tag)})
    delete_rows(lake, BRONZE_TAGS, F.col("userId") == F.lit(deleted_user))
    staged = lake.table(BRONZE_TAGS_STAGING)
    stamp = F.lit(millis(merge_time)).cast("timestamp")
    merge_rows(lake, BRONZE_TAGS, staged, MERGE_KEY,
               set_on_match={"tag": "tag", "modified_datetime": stamp},
               insert_values={c: c for c in BRONZE_TAGS.column_names if c != "modified_datetime"})


def _staged_lake(spark: SparkSession, folder: str, name: str, load_time, merge_time) -> Lake:
    lake = Lake.fresh(spark, name)
    rows = bind_by_position(read_input(spark, folder, "movie_tags"), TAG_FILE_COLUMNS)
    load_to_bronze(lake, BRONZE_TAGS, rows, load_time or utc_now())
    staged_upsert(lake, [3, 4], "TERROR", 4, merge_time or utc_now())
    return lake


@utc_job
def staged_tag_upsert(spark: SparkSession, folder: str, load_time: dt.datetime | None = None,
                      merge_time: dt.datetime | None = None) -> DataFrame:
    """Stage users 3 and 4, retag them TERROR, delete user 4, merge back; return bronze tags."""
    return _staged_lake(spark, folder, "staged_tag_upsert", load_time, merge_time).table(BRONZE_TAGS)


@utc_job
def table_history(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """The audit history of bronze tags across the staged upsert, newest first."""
    lake = _staged_lake(spark, folder, "table_history", None, None)
    return history(lake, BRONZE_TAGS, limit)


# change batches -----------------------------------------------------------------------------


def latest_changes(updates: DataFrame) -> DataFrame:
    """One change per complete key: latest received_at, then highest batch_id, then greatest tag.

    Changes with a null key part are all kept; they can never match a target row.
    """
    complete_key = F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()
    cols = ["userId", "movieId", "tag", "timestamp_event", "received_at", "batch_id"]
    keyed = latest_per_key(updates.filter(complete_key).select(*cols), MERGE_KEY,
                           [F.col("received_at"), F.col("batch_id"), F.col("tag")])
    return keyed.select(*cols).unionByName(updates.filter(~complete_key).select(*cols))


def apply_tag_changes(lake: Lake, updates: DataFrame, merge_time: dt.datetime) -> WriteResult:
    """Merge received change batches into bronze tags; inserted rows are stamped as loaded now."""
    stamp = F.lit(merge_time).cast("timestamp")
    return merge_rows(lake, BRONZE_TAGS, latest_changes(updates), MERGE_KEY,
                      set_on_match={"tag": "tag", "modified_datetime": stamp},
                      insert_values={"userId": "userId", "movieId": "movieId", "tag": "tag",
                                     "timestamp_event": "timestamp_event", "created_datetime": stamp})


@utc_job
def tag_updates_upsert(spark: SparkSession, folder: str, load_time: dt.datetime | None = None,
                       merge_time: dt.datetime | None = None) -> DataFrame:
    """Apply the received tag change batches to bronze tags; the latest change per key wins."""
    lake = Lake.fresh(spark, "tag_updates_upsert")
    rows = bind_by_position(read_input(spark, folder, "movie_tags"), TAG_FILE_COLUMNS)
    load_to_bronze(lake, BRONZE_TAGS, rows, load_time or utc_now())
    apply_tag_changes(lake, read_input(spark, folder, "tag_updates"), merge_time or utc_now())
    return lake.table(BRONZE_TAGS)


@utc_job
def merge_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge keys of the tags held by two or more rows, with their row and distinct-movie counts."""
    tags = read_input(spark, folder, "movie_tags")
    complete_key = F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()
    return (tags.filter(complete_key).groupBy(*MERGE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("movieId").alias("movies"))
            .filter(F.col("rows") > 1))


MERGE_KEY_DUPLICATES_SQL = """
SELECT userId, timestamp_event, count(*) AS rows, count(DISTINCT movieId) AS movies
FROM movie_tags
WHERE userId IS NOT NULL AND timestamp_event IS NOT NULL
GROUP BY userId, timestamp_event
HAVING count(*) > 1
"""


def change_batch_report(updates: DataFrame, tags: DataFrame) -> DataFrame:
    """Per change batch: changes, distinct keys, keys already tagged, null keys, late and repeated rows.

    A change is late when it was received before the latest receipt of any lower batch. Identical
    rows are grouped with their count (combined map-side) and every figure is an aggregate of that
    grouping per batch; the running maximum runs over one row per batch.
    """
    complete_key = F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()
    grouped = updates.groupBy(*updates.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = grouped.groupBy("batch_id").agg(
        F.sum("_n").alias("changes"), F.max("received_at").alias("_last_received"),
        F.sum(F.when(~complete_key, F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum(F.col("_n") - 1).alias("repeated"))
    prior = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per batch: the window over batches never sees change rows.
    bounds = per_batch.select("batch_id", F.max("_last_received").over(prior).alias("_prior_last"))
    late = (grouped.join(bounds, "batch_id").groupBy("batch_id")
            .agg(F.sum(F.when(F.col("received_at") < F.col("_prior_last"), F.col("_n")).otherwise(0)).alias("late")))
    keys = grouped.filter(complete_key).select("batch_id", *MERGE_KEY).distinct()
    tagged = tags.filter(F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()).select(*MERGE_KEY).distinct()
    key_counts = (keys.join(tagged.withColumn("_tagged", F.lit(1)), MERGE_KEY, "left").groupBy("batch_id")
                  .agg(F.count(F.lit(1)).alias("keys"), F.count("_tagged").alias("existing_keys")))
    out = per_batch.join(late, "batch_id", "left").join(key_counts, "batch_id", "left")
    zero = F.lit(0)
    return out.select("batch_id", F.col("changes").cast("bigint"),
                      F.coalesce("keys", zero).cast("bigint").alias("keys"),
                      F.coalesce("existing_keys", zero).cast("bigint").alias("existing_keys"),
                      F.col("null_keys").cast("bigint"), F.coalesce("late", zero).cast("bigint").alias("late"),
                      F.col("repeated").cast("bigint"))


@utc_job
def tag_updates_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per change batch: how many changes, how many hit existing tag keys, how many arrived late."""
    return change_batch_report(read_input(spark, folder, "tag_updates"), read_input(spark, folder, "movie_tags"))


TAG_UPDATES_BATCH_REPORT_SQL = """
WITH b AS (SELECT batch_id, count(*) AS changes, max(received_at) AS last_received,
                  count(*) FILTER (WHERE userId IS NULL OR timestamp_event IS NULL) AS null_keys
           FROM tag_updates GROUP BY batch_id),
p AS (SELECT batch_id, max(last_received) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_last FROM b),
l AS (SELECT u.batch_id, count(*) FILTER (WHERE u.received_at < p.prior_last) AS late
      FROM tag_updates u JOIN p ON u.batch_id = p.batch_id GROUP BY u.batch_id),
k AS (SELECT DISTINCT batch_id, userId, timestamp_event FROM tag_updates
      WHERE userId IS NOT NULL AND timestamp_event IS NOT NULL),
t AS (SELECT DISTINCT userId, timestamp_event FROM movie_tags WHERE userId IS NOT NULL AND timestamp_event IS NOT NULL),
kc AS (SELECT k.batch_id, count(*) AS keys, count(t.userId) AS existing_keys
       FROM k LEFT JOIN t ON k.userId = t.userId AND k.timestamp_event = t.timestamp_event GROUP BY k.batch_id),
r AS (SELECT batch_id, sum(n - 1) AS repeated FROM (
        SELECT batch_id, count(*) AS n FROM tag_updates
        GROUP BY batch_id, userId, movieId, tag, timestamp_event, received_at) GROUP BY batch_id)
SELECT b.batch_id, b.changes, coalesce(kc.keys, 0) AS keys, coalesce(kc.existing_keys, 0) AS existing_keys,
       b.null_keys, coalesce(l.late, 0) AS late, coalesce(r.repeated, 0)::BIGINT AS repeated
FROM b LEFT JOIN l ON b.batch_id = l.batch_id LEFT JOIN kc ON b.batch_id = kc.batch_id
LEFT JOIN r ON b.batch_id = r.batch_id
"""


def version_history(updates: DataFrame) -> DataFrame:
    """The versions of each tag key, with the span of time in which each was current.

    Of changes received at one instant the highest batch counts, then the greatest tag. A change to the same tag
    starts no version.
    """
    complete_key = F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()
    changes = updates.filter(complete_key).groupBy(*MERGE_KEY, "received_at").agg(F.max(F.struct("batch_id", "tag")).alias("last"))
    in_order = Window.partitionBy(*MERGE_KEY).orderBy("received_at")
    changes = changes.select(*MERGE_KEY, "received_at", "last.*").withColumn("_first", F.row_number().over(in_order) == 1)
    same = F.col("tag").eqNullSafe(F.lag("tag").over(in_order))
    starts = changes.withColumn("_starts", F.col("_first") | ~same).filter("_starts")
    return starts.select(
        "userId", "timestamp_event", F.row_number().over(in_order).cast("bigint").alias("version"), "tag", "batch_id",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


@utc_job
def tag_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The received tag changes as a version history, to read a tag as of any time."""
    return version_history(read_input(spark, folder, "tag_updates"))


TAG_VERSIONS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY userId, timestamp_event, received_at
                                        ORDER BY batch_id DESC, tag DESC NULLS LAST) AS rn
           FROM tag_updates WHERE userId IS NOT NULL AND timestamp_event IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS n, lag(tag) OVER w AS before FROM c WHERE rn = 1
      WINDOW w AS (PARTITION BY userId, timestamp_event ORDER BY received_at))
SELECT userId, timestamp_event, row_number() OVER w AS version, tag, batch_id, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to
FROM l WHERE n = 1 OR tag IS DISTINCT FROM before
WINDOW w AS (PARTITION BY userId, timestamp_event ORDER BY received_at)
"""


# The same result in plain SQL, with the job's clock as a parameter; fill in with str.format(load_time=…, merge_time=…),
# times written as 'YYYY-MM-DD HH:MM:SS.ffffff' in UTC.
_STAMPED = """userId, movieId, {value}, timestamp_event, TIMESTAMPTZ '{load_time}' AS created_datetime,
       year(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_year,
       month(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_month,
       day(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_day, NULL::TIMESTAMPTZ AS modified_datetime"""

TAGS_CSV_TO_BRONZE_SQL_TEMPLATE = "SELECT " + _STAMPED.replace("{value}", "tag") + " FROM movie_tags"
RATINGS_CSV_TO_BRONZE_SQL_TEMPLATE = "SELECT " + _STAMPED.replace("{value}", "rating") + " FROM movie_ratings"

STAGED_TAG_UPSERT_SQL_TEMPLATE = """
WITH t AS (SELECT * FROM movie_tags WHERE userId IS DISTINCT FROM 4),
s AS (SELECT userId, movieId, 'TERROR' AS tag, timestamp_event FROM movie_tags WHERE userId IN (3, 4)),
m AS (SELECT t.userId, t.movieId, s.tag, t.timestamp_event, TIMESTAMPTZ '{merge_time}' AS modified_datetime
      FROM t JOIN s ON t.userId = s.userId AND t.timestamp_event = s.timestamp_event),
k AS (SELECT t.*, NULL::TIMESTAMPTZ AS modified_datetime FROM t
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userId = t.userId AND s.timestamp_event = t.timestamp_event)),
i AS (SELECT s.*, NULL::TIMESTAMPTZ AS modified_datetime FROM s
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.userId = t.userId AND s.timestamp_event = t.timestamp_event)),
a AS (SELECT * FROM m UNION ALL SELECT * FROM k UNION ALL SELECT * FROM i)
SELECT userId, movieId, tag, timestamp_event, TIMESTAMPTZ '{load_time}' AS created_datetime,
       year(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_year,
       month(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_month,
       day(TIMESTAMPTZ '{load_time}')::INTEGER AS created_date_day, modified_datetime FROM a
"""

TAG_UPDATES_UPSERT_SQL_TEMPLATE = """
WITH c AS (SELECT * FROM tag_updates WHERE userId IS NOT NULL AND timestamp_event IS NOT NULL),
l AS (SELECT userId, movieId, tag, timestamp_event FROM (
        SELECT *, row_number() OVER (PARTITION BY userId, timestamp_event
                                     ORDER BY received_at DESC, batch_id DESC, tag DESC NULLS LAST) AS rn FROM c)
      WHERE rn = 1),
s AS (SELECT * FROM l UNION ALL
      SELECT userId, movieId, tag, timestamp_event FROM tag_updates WHERE userId IS NULL OR timestamp_event IS NULL),
t AS (SELECT t.userId, t.movieId, CASE WHEN s.userId IS NOT NULL THEN s.tag ELSE t.tag END AS tag, t.timestamp_event,
             TIMESTAMPTZ '{load_time}' AS created_datetime,
             CASE WHEN s.userId IS NOT NULL THEN TIMESTAMPTZ '{merge_time}' END AS modified_datetime
      FROM movie_tags t LEFT JOIN l s ON t.userId = s.userId AND t.timestamp_event = s.timestamp_event),
i AS (SELECT s.userId, s.movieId, s.tag, s.timestamp_event, TIMESTAMPTZ '{merge_time}' AS created_datetime,
             NULL::TIMESTAMPTZ AS modified_datetime FROM s
      WHERE NOT EXISTS (SELECT 1 FROM movie_tags t WHERE t.userId = s.userId AND t.timestamp_event = s.timestamp_event)),
a AS (SELECT * FROM t UNION ALL SELECT * FROM i)
SELECT userId, movieId, tag, timestamp_event, created_datetime, year(created_datetime)::INTEGER AS created_date_year,
       month(created_datetime)::INTEGER AS created_date_month, day(created_datetime)::INTEGER AS created_date_day,
       modified_datetime FROM a
"""
