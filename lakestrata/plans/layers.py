"""Keeping silver and gold in step with bronze, at the cost of what changed.

Silver and gold tables are partitioned by groups of movies. A change to bronze is followed through the layers by its keys:
the silver rows of the changed keys, before and after, tell which movies differ; only their statistics are computed anew and
only their partitions are rewritten.

Each step leaves the layer that shows what is still to do for last. So a job that stopped halfway can simply run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, GOLD_MOVIE_STATS, SILVER_RATINGS, SILVER_TAGS, TableSpec
from lakestrata.lake.writes import WriteResult, append, delete_rows, partition_filter, rewrite_partitions
from lakestrata.plans.bronze import (
    MERGE_KEY,
    RATING_FILE_COLUMNS,
    TAG_FILE_COLUMNS,
    TAG_UPDATES_UPSERT_SQL_TEMPLATE,
    apply_tag_changes,
    bind_by_position,
    load_to_bronze,
    utc_now,
)
from lakestrata.plans.gold import GOLD_MOVIE_STATS_SQL, movie_stats
from lakestrata.plans.silver import SILVER_RATINGS_SQL, SILVER_TAGS_SQL, refine_ratings, refine_tags
from lakestrata.sources.files import read_input
from lakestrata.workspace import utc_job

LAYERED = (BRONZE_TAGS, BRONZE_RATINGS, SILVER_TAGS, SILVER_RATINGS, GOLD_MOVIE_STATS)
TAG_ROW = ["userId", "movieId", "tag", "timestamp_event"]


def build_layers(lake: Lake, tags: DataFrame, ratings: DataFrame, load_time: dt.datetime) -> None:
    """Load landed tags and ratings into bronze and build silver and gold from them in full."""
    load_to_bronze(lake, BRONZE_TAGS, tags, load_time)
    load_to_bronze(lake, BRONZE_RATINGS, ratings, load_time)
    for spec in (SILVER_TAGS, SILVER_RATINGS, GOLD_MOVIE_STATS):
        lake.create_table(spec)
    append(lake, SILVER_TAGS, refine_tags(lake.table(BRONZE_TAGS)))
    append(lake, SILVER_RATINGS, refine_ratings(lake.table(BRONZE_RATINGS)))
    append(lake, GOLD_MOVIE_STATS, movie_stats(lake.table(SILVER_RATINGS), lake.table(SILVER_TAGS)))


def movie_partitions(spec: TableSpec, movies: DataFrame) -> list[tuple]:
    """The partitions that hold the given movies."""
    bucket = F.expr(spec.column("movie_bucket").generated)
    return [tuple(r) for r in movies.select(bucket.alias("movie_bucket")).distinct().collect()]  # at most MOVIE_BUCKETS rows


def refresh_movie_stats(lake: Lake, movies: DataFrame, ratings: DataFrame, tags: DataFrame, refresh_time: dt.datetime) -> WriteResult:
    """Compute the gold rows of ``movies`` (``movieId``, unique) anew from their silver rows; other movies keep theirs.

    A movie without silver rows loses its gold row. ``ratings`` and ``tags`` may hold other movies too.
    """
    parts = movie_partitions(GOLD_MOVIE_STATS, movies)
    if not parts:
        return WriteResult()
    scope = lake.table(GOLD_MOVIE_STATS).filter(partition_filter(GOLD_MOVIE_STATS, parts))
    with lake.staging() as stage:
        mine = [t.filter(partition_filter(GOLD_MOVIE_STATS, parts)).join(movies, "movieId", "left_semi") for t in (ratings, tags)]
        fresh = stage(movie_stats(*mine).withColumn("refreshed_at", F.lit(refresh_time).cast("timestamp")), "movie_stats")
        had, has = (t.select("movieId", F.lit(1).alias(n)) for t, n in ((scope.join(movies, "movieId", "left_semi"), "had"), (fresh, "has")))
        n = had.join(has, "movieId", "full_outer").agg(*[F.count(F.when(c, 1)).alias(name) for name, c in (
            ("new", F.col("had").isNull()), ("same", F.col("had") == F.col("has")), ("gone", F.col("has").isNull()))]).first()
        kept = scope.drop("movie_bucket").join(movies, "movieId", "left_anti")
        return rewrite_partitions(lake, GOLD_MOVIE_STATS, kept.unionByName(fresh), parts, "REFRESH",
                                  WriteResult(rows_inserted=n["new"], rows_updated=n["same"], rows_deleted=n["gone"]))


# changes -----------------------------------------------------------------------------------


def carry_tag_changes(lake: Lake, updates: DataFrame, merge_time: dt.datetime) -> WriteResult:
    """Merge received tag changes into bronze and bring silver tags and gold movie stats up to date.

    Returns what changed in gold. A repeated run finds no differing silver rows and rewrites neither silver nor gold.
    """
    apply_tag_changes(lake, updates, merge_time)
    # A silver row carries its bronze rows' key, so rows of other keys are as they were.
    keys = updates.filter(F.col("userId").isNotNull() & F.col("timestamp_event").isNotNull()).select(*MERGE_KEY).distinct()
    now = refine_tags(lake.table(BRONZE_TAGS).join(keys, MERGE_KEY, "left_semi")).select(*TAG_ROW, F.lit(True).alias("now"))
    was = lake.table(SILVER_TAGS).join(keys, MERGE_KEY, "left_semi").select(*TAG_ROW, F.lit(True).alias("was"))
    with lake.staging() as stage:
        differing = stage(now.join(was, TAG_ROW, "full_outer").filter(F.col("now").isNull() | F.col("was").isNull()), "differing_tags")
        movies = stage(differing.select("movieId").distinct(), "differing_movies")
        parts = movie_partitions(SILVER_TAGS, movies)
        if not parts:
            return WriteResult()
        scope = lake.table(SILVER_TAGS).filter(partition_filter(SILVER_TAGS, parts))
        added = differing.filter("now").select(*TAG_ROW, F.timestamp_seconds("timestamp_event").alias("event_time"))
        bucket = F.expr(SILVER_TAGS.column("movie_bucket").generated).alias("movie_bucket")
        renewed = scope.join(differing.filter("was"), TAG_ROW, "left_anti").unionByName(added.select("*", bucket))
        # Gold first: as long as silver holds the old rows, a run that stopped here finds the same movies again.
        result = refresh_movie_stats(lake, movies, lake.table(SILVER_RATINGS), renewed, merge_time)
        n = differing.agg(F.count("now").alias("added"), F.count("was").alias("removed")).first()
        rewrite_partitions(lake, SILVER_TAGS, renewed, parts, "REFRESH", WriteResult(rows_inserted=n["added"], rows_deleted=n["removed"]))
        return result


def _layered_lake(spark: SparkSession, folder: str, name: str, load_time: dt.datetime | None) -> Lake:
    lake = Lake.fresh(spark, name)
    build_layers(lake, bind_by_position(read_input(spark, folder, "movie_tags"), TAG_FILE_COLUMNS),
                 bind_by_position(read_input(spark, folder, "movie_ratings"), RATING_FILE_COLUMNS), load_time or utc_now())
    return lake


@utc_job
def gold_incremental_refresh(spark: SparkSession, folder: str, load_time: dt.datetime | None = None,
                             merge_time: dt.datetime | None = None) -> DataFrame:
    """Carry the received tag changes into gold movie stats and tell which movies were computed anew."""
    lake, merge_time = _layered_lake(spark, folder, "gold_refresh", load_time), merge_time or utc_now()
    carry_tag_changes(lake, read_input(spark, folder, "tag_updates"), merge_time)
    return refreshed_movie_stats(lake, merge_time)


def refreshed_movie_stats(lake: Lake, refresh_time: dt.datetime) -> DataFrame:
    """Gold movie stats, with ``refreshed`` true where the refresh at ``refresh_time`` computed the row."""
    refreshed = F.coalesce(F.col("refreshed_at") == F.lit(refresh_time).cast("timestamp"), F.lit(False))
    return lake.table(GOLD_MOVIE_STATS).withColumn("refreshed", refreshed).drop("refreshed_at", "movie_bucket")


_MERGED = TAG_UPDATES_UPSERT_SQL_TEMPLATE.format(load_time="2024-01-01 00:00:00", merge_time="2024-01-02 00:00:00")
_AFTER = SILVER_TAGS_SQL.replace("FROM movie_tags", "FROM merged")
GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH merged AS ({_MERGED}), was AS ({SILVER_TAGS_SQL}), now AS ({_AFTER}),
differing AS ((FROM was EXCEPT FROM now) UNION (FROM now EXCEPT FROM was)),
stats AS ({GOLD_MOVIE_STATS_SQL.replace(SILVER_TAGS_SQL, _AFTER)})
SELECT *, movieId IN (SELECT movieId FROM differing) AS refreshed FROM stats
"""


# erasure -----------------------------------------------------------------------------------


def _row_counts(lake: Lake) -> dict[str, int]:
    counts = [lake.table(s).agg(F.lit(f"{s.layer}.{s.name}").alias("table_name"), F.count(F.lit(1)).alias("rows")) for s in LAYERED]
    return dict(map(tuple, reduce(DataFrame.unionAll, counts).collect()))


def erase_users(lake: Lake, users: list[int], erase_time: dt.datetime) -> DataFrame:
    """Remove every row of ``users`` from all layers, and report each table's rows before and after.

    Gold is computed anew for the movies they had tagged or rated, and ``rows_changed`` counts those that keep their row.
    Files that held a removed row are replaced. A repeated run changes nothing.
    """
    before, theirs = _row_counts(lake), F.col("userId").isin(users)
    tags, ratings = lake.table(SILVER_TAGS), lake.table(SILVER_RATINGS)
    movies = tags.filter(theirs).select("movieId").union(ratings.filter(theirs).select("movieId")).distinct()
    with lake.staging() as stage:  # the refresh asks for the movies several times; silver is searched for them once
        # Gold first: as long as silver holds their rows, a run that stopped here finds the same movies again.
        changed = refresh_movie_stats(lake, stage(movies, "erased_movies"), ratings.filter(~theirs), tags.filter(~theirs), erase_time)
    for spec in (SILVER_TAGS, SILVER_RATINGS, BRONZE_TAGS, BRONZE_RATINGS):
        delete_rows(lake, spec, theirs)
    after = _row_counts(lake)
    gold = f"{GOLD_MOVIE_STATS.layer}.{GOLD_MOVIE_STATS.name}"
    rows = [(name, before[name], after[name], changed.rows_updated if name == gold else 0) for name in before]
    return lake.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


@utc_job
def user_erasure(spark: SparkSession, folder: str, users: tuple[int, ...] = (4,)) -> DataFrame:
    """Erase users from every layer of the lake and report what was removed from each table."""
    return erase_users(_layered_lake(spark, folder, "user_erasure", None), list(users), utc_now())


USER_ERASURE_SQL = f"""
WITH tags AS ({SILVER_TAGS_SQL}), ratings AS ({SILVER_RATINGS_SQL}),
rows AS (SELECT 'bronze.tags' AS table_name, userId, NULL AS movieId FROM movie_tags
         UNION ALL SELECT 'bronze.ratings', userId, NULL FROM movie_ratings
         UNION ALL SELECT 'silver.tags', userId, movieId FROM tags
         UNION ALL SELECT 'silver.ratings', userId, movieId FROM ratings),
movies AS (SELECT movieId, bool_or(userId <> 4) AS kept, bool_or(userId = 4) AS touched FROM rows
           WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE userId IS DISTINCT FROM 4) AS rows_after,
       0::BIGINT AS rows_changed FROM rows GROUP BY table_name
UNION ALL
SELECT 'gold.movie_stats', count(*), count(*) FILTER (WHERE kept), count(*) FILTER (WHERE kept AND touched) FROM movies
"""
