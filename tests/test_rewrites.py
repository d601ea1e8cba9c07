"""Changes write each touched partition once and leave the files of all others as they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.compaction import compact
from lakestrata.lake.spec import BRONZE_RATINGS
from lakestrata.lake.writes import append, delete_rows, merge_rows, update_rows
from lakestrata.plans.bronze import load_to_bronze
from lakestrata.streaming.devices import land_payloads
from lakestrata.streaming.sources import file_stream
from lakestrata.workspace import session_conf


def _lake(spark, name, rows=3000, files=1):
    """Made-up ratings over three months."""
    lake = Lake.fresh(spark, name)
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    ratings = spark.range(rows).selectExpr(
        "cast(id as int) userId", "cast(id % 7 as int) movieId", "float(1.5) rating", "cast(id as int) timestamp_event",
        "timestamp_seconds(1600000000 + (id % 3) * 2700000) created_datetime")
    append(lake, BRONZE_RATINGS, ratings.repartition(files), rebalance=False)
    return lake


def _files(lake):
    rows = lake.spark.table(lake.table_name(BRONZE_RATINGS)).select(
        "created_date_month", F.col("_metadata.file_path").alias("f")).distinct().collect()
    return {m: {r.f for r in rows if r[0] == m} for m in {r[0] for r in rows}}


def test_changes_leave_other_partitions_and_the_scratch_folder_alone(spark):
    lake = _lake(spark, "rewrites")
    before = _files(lake)
    hit = (F.col("userId") % 3 == 0) & (F.col("userId") < 30)  # rows of the first month only
    first = lake.table(BRONZE_RATINGS).where(hit).first().created_date_month
    assert update_rows(lake, BRONZE_RATINGS, hit, {"rating": F.lit(5.0)}).rows_updated == 10
    assert delete_rows(lake, BRONZE_RATINGS, hit & (F.col("movieId") == 0)).rows_deleted == 2
    source = spark.createDataFrame([(3, 3, 4.0), (6, 6, 4.0)], "userId int, movieId int, rating float")
    result = merge_rows(lake, BRONZE_RATINGS, source, ["userId", "movieId"], {"rating": "rating"}, {
        "userId": "userId", "movieId": "movieId", "rating": "rating", "created_datetime": F.lit(None).cast("timestamp")})
    assert (result.rows_updated, result.rows_inserted) == (2, 0)
    after = _files(lake)
    assert {m: f for m, f in after.items() if m != first} == {m: f for m, f in before.items() if m != first}
    assert not after[first] & before[first]
    got = lake.table(BRONZE_RATINGS).groupBy("rating").count().collect()
    assert {(r[0], r[1]) for r in got} == {(1.5, 2990), (5.0, 6), (4.0, 2)}
    whole_month = F.col("created_date_month") == first
    delete_rows(lake, BRONZE_RATINGS, whole_month)
    assert set(_files(lake)) == set(before) - {first}


def test_compacted_files_are_even(spark):
    lake = _lake(spark, "even_files", files=12)
    compact(lake, BRONZE_RATINGS, max_records=300)
    rows = [r["n"] for r in spark.table(lake.table_name(BRONZE_RATINGS)).groupBy("_metadata.file_path").agg(F.count("*").alias("n")).collect()]
    assert sum(rows) == 3000 and len(rows) == 12 and max(rows) <= 1.2 * min(rows)


def test_a_busy_date_is_written_by_several_tasks(spark, tmp_path):
    # Made-up messages, nearly all of one day.
    spark.range(4000).selectExpr(
        "concat('f', id) flow_id", "timestamp_seconds(1600000000 + if(id < 20, id * 86400, 0)) received_at", "'t' topic",
        "1 qos", "false duplicate", "encode('x', 'UTF-8') payload").write.parquet(str(tmp_path / "device_payloads.parquet"))
    out = str(tmp_path / "out")
    land_payloads(file_stream(spark, str(tmp_path), "device_payloads"), out, str(tmp_path / "checkpoint"))
    landed = spark.read.parquet(out)
    files = landed.groupBy("received_date").agg(F.countDistinct("_metadata.file_path").alias("files"), F.count("*").alias("n"))
    busy = files.orderBy(F.desc("n")).first()
    assert landed.count() == 4000 and busy.files > 1 and files.where("n = 1 and files > 1").count() == 0


def test_loads_and_deletes_leave_rows_in_their_tasks(spark):
    lake = Lake.fresh(spark, "in_place")
    rows = spark.range(0, 400, 1, 4).selectExpr("int(id) userId", "1 movieId", "float(3) rating", "int(id) timestamp_event")
    load_to_bronze(lake, BRONZE_RATINGS, rows, dt.datetime(2024, 1, 1))
    files = lambda: lake.table(BRONZE_RATINGS).groupBy(F.input_file_name()).agg(F.min("userId"), F.max("userId")).collect()
    ranges = lambda: sorted(tuple(r)[1:] for r in files())
    assert ranges() == [(0, 99), (100, 199), (200, 299), (300, 399)]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.files.openCostInBytes": "100000"}):
        delete_rows(lake, BRONZE_RATINGS, F.col("userId") == 100)
    assert ranges() == [(0, 99), (101, 199), (200, 299), (300, 399)]
