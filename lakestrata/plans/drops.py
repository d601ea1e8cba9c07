"""Dropped CSV files carried through bronze and silver into gold, each file exactly once.

A load first writes the parsed lines of its new files aside and registers them; only then does it touch a table. If it stops
halfway, the next run finds the load unfinished and completes it from those lines: it removes what the load already appended,
known by its load time, and appends the whole again. Silver and gold are computed anew only for the movies of a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, GOLD_MOVIE_STATS, SILVER_RATINGS, SILVER_TAGS
from lakestrata.lake.writes import WriteResult, delete_rows, partition_filter, rewrite_partitions
from lakestrata.plans.bronze import load_to_bronze, utc_now
from lakestrata.plans.gold import GOLD_MOVIE_STATS_SQL
from lakestrata.plans.landing import LANDING_DROP_INGEST_SQL, SPECS
from lakestrata.plans.layers import movie_partitions, refresh_movie_stats
from lakestrata.plans.silver import refine_ratings, refine_tags
from lakestrata.sources.files import read_input
from lakestrata.sources.landing import LANDING_SCHEMAS, parse_landing_lines
from lakestrata.workspace import path_exists, utc_job

REGISTERED = "load_time timestamp, lines string, file_name string, known boolean"
FINISHED = "load_time timestamp"


def _read(lake: Lake, what: str, schema: str) -> DataFrame:
    path = f"{lake.root}/_loads/{what}"
    return lake.spark.read.schema(schema).parquet(path) if path_exists(lake.spark, path) else lake.spark.createDataFrame([], schema)


def loaded_files(lake: Lake) -> DataFrame:
    """The files taken so far: ``load_time, lines, file_name, known``; a file whose name has no schema is not ``known``."""
    return _read(lake, "registered", REGISTERED)


def quarantined_lines(lake: Lake) -> DataFrame:
    """``file_name, line_no, line``: the lines of known files that could not be loaded."""
    folders = [r.lines for r in loaded_files(lake).select("lines").distinct().collect()]  # one for each load
    if not folders:
        return lake.spark.createDataFrame([], "file_name string, line_no long, line string")
    return lake.spark.read.parquet(*folders).where(F.col("is_data") & ~F.col("valid") & F.col("kind").isNotNull()).select(
        "file_name", "line_no", F.col("_raw").alias("line"))


def load_new_files(lake: Lake, lines: DataFrame, load_time: dt.datetime) -> int:
    """Carry the files in ``lines`` (``file_name, line_no, line``) that are new into all layers; return how many were new.

    Files are told apart by their full names, so all lines of a file must come in one run. Loads must not run at the same time.
    """
    for spec in (BRONZE_TAGS, BRONZE_RATINGS, SILVER_TAGS, SILVER_RATINGS, GOLD_MOVIE_STATS):
        lake.create_layers((spec.layer,))
        lake.create_table(spec)
    _finish_loads(lake)
    seen = loaded_files(lake)
    # A load is known by its time, so no two loads may share one.
    last = seen.agg(F.max(F.unix_micros("load_time"))).first()[0]
    micros = max(round(load_time.timestamp() * 1_000_000), (last or 0) + 1)
    new = lines.join(seen.select("file_name"), "file_name", "left_anti")
    folder = lake.scratch("landed_lines")
    parse_landing_lines(new, all_lines=True).write.parquet(folder)
    files = lake.spark.read.parquet(folder).groupBy("file_name").agg(F.max("kind").isNotNull().alias("known"))
    n = files.count()
    if n:
        files.select(F.timestamp_micros(F.lit(micros)).alias("load_time"), F.lit(folder).alias("lines"), "file_name", "known").write.mode(
            "append").parquet(f"{lake.root}/_loads/registered")
        _finish_loads(lake)
    return n


def _finish_loads(lake: Lake) -> None:
    """Complete every registered load that isn't finished, in order."""
    open_loads = loaded_files(lake).select("load_time", "lines").distinct().join(_read(lake, "finished", FINISHED), "load_time", "left_anti")
    for load in open_loads.select(F.unix_micros("load_time").alias("micros"), "lines").orderBy("micros").collect():
        load_time = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=load.micros)
        stamp = F.timestamp_micros(F.lit(load.micros))
        parsed = lake.spark.read.parquet(load.lines).where("valid")
        for kind, schema in LANDING_SCHEMAS.values():
            spec = SPECS[kind]
            begun = F.col("created_datetime") == stamp
            if not lake.table(spec).where(begun).isEmpty():
                delete_rows(lake, spec, begun)
            load_to_bronze(lake, spec, parsed.where(F.col("kind") == kind).select(*[c for c, _ in schema]), load_time)
        refresh_movies(lake, parsed.where(F.col("movieId").isNotNull()).select("movieId").distinct(), load_time)
        lake.spark.range(0, 1, 1, 1).select(stamp.alias("load_time")).write.mode("append").parquet(f"{lake.root}/_loads/finished")


def refresh_movies(lake: Lake, movies: DataFrame, refresh_time: dt.datetime) -> None:
    """Compute the silver and gold rows of ``movies`` (``movieId``, unique) anew from bronze; other movies keep theirs."""
    parts = movie_partitions(SILVER_TAGS, movies)
    if not parts:
        return
    for bronze, silver, refine in ((BRONZE_TAGS, SILVER_TAGS, refine_tags), (BRONZE_RATINGS, SILVER_RATINGS, refine_ratings)):
        kept = lake.table(silver).where(partition_filter(silver, parts)).join(movies, "movieId", "left_anti").drop("movie_bucket")
        fresh = refine(lake.table(bronze).join(movies, "movieId", "left_semi"))
        rewrite_partitions(lake, silver, kept.unionByName(fresh), parts, "REFRESH", WriteResult())
    refresh_movie_stats(lake, movies, lake.table(SILVER_RATINGS), lake.table(SILVER_TAGS), refresh_time)


@utc_job
def landing_to_gold(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Gold movie stats after all dropped files of ratings and tags were carried through the layers."""
    lake = Lake.fresh(spark, "landing_to_gold")
    load_new_files(lake, read_input(spark, folder, "landing_lines"), load_time or utc_now())
    return lake.table(GOLD_MOVIE_STATS).drop("refreshed_at", "movie_bucket")


LANDING_TO_GOLD_SQL = f"""
WITH landed AS ({LANDING_DROP_INGEST_SQL}),
movie_tags AS (SELECT userId, movieId, tag, timestamp_event FROM landed WHERE valid AND kind = 'tags'),
movie_ratings AS (SELECT userId, movieId, rating, timestamp_event FROM landed WHERE valid AND kind = 'ratings')
FROM ({GOLD_MOVIE_STATS_SQL})
"""
