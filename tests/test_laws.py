"""Laws of the jobs whose output is not fixed by SQL: upkeep keeps rows, reports agree with the
catalog, routes agree with each other, approximate quartiles stay within their rank error."""

from __future__ import annotations

import math

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of, sf
from lakestrata.lake.catalog import Lake
from lakestrata.lake.compaction import compact, partition_files
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS
from lakestrata.plans import bronze, lake_admin, profiles, roundtrip
from lakestrata.sources.files import file_backed_view, read_input

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp_event"]


def test_compaction_keeps_rows_and_bounds_files(spark):
    folder = sf("sf0.01")
    target = 200_000
    before = rows_of(read_input(spark, folder, "movie_ratings").select(*RATING_COLUMNS))
    out = lake_admin.compact_table(spark, folder, target_bytes=target)
    assert rows_of(out.select(*RATING_COLUMNS)) == before
    files = out.groupBy("created_date_year", "created_date_month").agg(
        F.countDistinct(F.col("_metadata.file_path")).alias("files")).collect()
    sizes = out.select(F.col("_metadata.file_path"), F.col("_metadata.file_size")).distinct().agg(
        F.sum("file_size")).collect()[0][0]
    for r in files:
        assert 1 <= r.files <= math.ceil(sizes / target) + 1


def test_compaction_records_history_and_skips_well_laid_partitions(spark):
    from lakestrata.lake.writes import append, history

    lake = Lake.fresh(spark, "law_compact")
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    rows = bronze.stamp_load_time(bronze.bind_by_position(read_input(spark, sf("sf0.001"), "movie_ratings"),
                                                          bronze.RATING_FILE_COLUMNS), bronze.utc_now())
    append(lake, BRONZE_RATINGS, rows.repartition(12), rebalance=False)
    assert partition_files(lake, BRONZE_RATINGS).collect()[0].files == 12
    compact(lake, BRONZE_RATINGS)
    compact(lake, BRONZE_RATINGS)
    assert partition_files(lake, BRONZE_RATINGS).collect()[0].files == 1
    assert [r.operation for r in history(lake, BRONZE_RATINGS).collect()] == ["OPTIMIZE", "WRITE"]


def test_sized_write_caps_records_and_files(spark):
    folder = sf("sf0.01")
    out = lake_admin.sized_write(spark, folder, max_records_per_file=7000, max_files=20)
    per_file = out.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 7000
    assert len(per_file) <= 20
    assert rows_of(out.select(*RATING_COLUMNS)) == rows_of(
        read_input(spark, folder, "movie_ratings").select(*RATING_COLUMNS))


def test_sized_write_compacts_a_crowded_partition(spark):
    lake = Lake.fresh(spark, "law_sized")
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    rows = bronze.stamp_load_time(bronze.bind_by_position(read_input(spark, sf("sf0.01"), "movie_ratings"),
                                                          bronze.RATING_FILE_COLUMNS), bronze.utc_now())
    from lakestrata.lake.compaction import sized_append

    sized_append(lake, BRONZE_RATINGS, rows.repartition(40), max_records_per_file=30_000, max_files=4)
    stats = partition_files(lake, BRONZE_RATINGS).collect()
    assert all(r.files <= 4 for r in stats)
    per_file = lake.table(BRONZE_RATINGS).groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 30_000


def test_table_detail_counts_files_and_rows(spark):
    folder = sf("sf0.001")
    r = lake_admin.table_detail_report(spark, folder).collect()[0]
    assert (r.table_name, r.format, list(r.partition_columns)) == (
        "bronze.ratings", "parquet", ["created_date_year", "created_date_month"])
    assert r.num_files >= 1 and r.size_in_bytes >= r.num_files
    assert r.num_rows == read_input(spark, folder, "movie_ratings").count()


def test_list_schemas_and_tables(spark):
    schemas = {r.namespace: r for r in lake_admin.list_schemas(spark, sf("sf0.001")).collect()}
    assert set(schemas) == {"default", "bronze", "silver", "gold"}
    for layer in ("bronze", "silver", "gold"):
        assert schemas[layer].location.rstrip("/").endswith(layer)
    tables = {(r.namespace, r.table_name, r.is_temporary) for r in lake_admin.list_tables(spark, sf("sf0.001")).collect()}
    assert tables == {("bronze", "tags", False), ("bronze", "tags_staging", False), ("bronze", "ratings", False)}


def test_describe_table_by_name_matches_spec(spark):
    rows = lake_admin.describe_table(spark, sf("sf0.001")).collect()
    assert [r.col_name for r in rows] == BRONZE_TAGS.column_names
    assert [r.data_type for r in rows] == ["int", "int", "string", "int", "timestamp", "int", "int", "int", "timestamp"]
    assert [r.col_name for r in rows if r.is_partition] == ["created_date_year", "created_date_month"]
    assert [r.col_name for r in rows if not r.nullable] == [
        "created_datetime", "created_date_year", "created_date_month", "created_date_day"]


def test_external_routes_agree_before_and_after_delete(spark):
    folder = sf("sf0.001")
    got = {(r.table_name, r.route): (r.rows, r.rows_after_delete)
           for r in lake_admin.external_table_routes(spark, folder).collect()}
    tags = read_input(spark, folder, "movie_tags")
    n_tags, n_user4 = tags.count(), tags.filter("userId = 4").count()
    n_ratings = read_input(spark, folder, "movie_ratings").count()
    for route in ("name", "path", "external"):
        assert got[("tags", route)] == (n_tags, n_tags - n_user4)
        assert got[("ratings", route)] == (n_ratings, n_ratings)


def test_table_history_of_the_staged_upsert(spark):
    folder = sf("sf0.001")
    h = bronze.table_history(spark, folder).collect()
    assert [r.version for r in h] == [2, 1, 0]
    assert [r.operation for r in h] == ["MERGE", "DELETE", "WRITE"]
    tags = read_input(spark, folder, "movie_tags")
    assert h[2].rows_inserted == tags.count()
    assert h[1].rows_deleted == tags.filter("userId = 4").count()
    assert h[0].rows_updated == tags.filter("userId = 3 AND timestamp_event IS NOT NULL").count()
    assert h[0].rows_inserted == tags.filter("userId = 4 OR (userId = 3 AND timestamp_event IS NULL)").count()
    assert h[0].ts >= h[1].ts >= h[2].ts
    assert [r.version for r in bronze.table_history(spark, folder, limit=2).collect()] == [2, 1]


def test_csv_and_parquet_round_trip_report(spark):
    got = {r.format: r for r in roundtrip.csv_parquet_roundtrip(spark, sf("odd")).collect()}
    assert not [t.name for t in spark.catalog.listTables() if t.isTemporary and t.name.startswith("ratings_")]
    n = read_input(spark, sf("odd"), "movie_ratings").count()
    for fmt in ("csv", "parquet"):
        r = got[fmt]
        assert (r.rows, r.same_rows, r.view_rows, r.second_write_changed) == (n, True, n, False)


def test_round_trip_counts_a_copy_that_differs_by_itself(spark, monkeypatch, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "shorter"))
    monkeypatch.setattr(roundtrip, "read_csv_inferred", lambda s, path: s.read.parquet(str(tmp_path / "shorter")).selectExpr(
        "id AS userId", "id AS movieId", "id AS rating", "id AS timestamp_event"))
    got = {r.format: r for r in roundtrip.csv_parquet_roundtrip(spark, sf("odd")).collect()}
    n = read_input(spark, sf("odd"), "movie_ratings").count()
    assert [(got[f].rows, got[f].same_rows, got[f].view_rows) for f in ("csv", "parquet")] == [(5, False, n), (n, True, n)]


def test_view_of_known_columns_reads_no_file_before_it_is_queried(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (None, None)], "`a b` int, c string")
    rows.write.option("header", "true").csv(str(tmp_path / "csv"))
    spark.sparkContext.setJobGroup("known columns", "")
    try:
        view = file_backed_view(spark, "known_columns", str(tmp_path / "csv"), "csv", {"header": "true"}, rows.schema)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("known columns")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert view.schema.simpleString() == rows.schema.simpleString() and sorted(view.collect(), key=str) == sorted(rows.collect(), key=str)
    spark.catalog.dropTempView("known_columns")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, folder):
    path = sf(folder)
    got = {r.column_name: r for r in profiles.rating_quartiles(spark, path).collect()}
    con = duckdb.connect()
    for c in RATING_COLUMNS:
        values = sorted(v for (v,) in con.execute(
            f"SELECT {c}::DOUBLE FROM read_parquet('{path}/movie_ratings.parquet') WHERE {c} IS NOT NULL").fetchall())
        n = len(values)
        r = got[c]
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            at_most = sum(1 for x in values if x <= v)
            at_least = sum(1 for x in values if x >= v)
            assert at_most >= q * n - 0.0001 * n and at_least >= (1 - q) * n - 0.0001 * n
            assert v in set(values)


def test_preview_is_a_sub_multiset_of_the_input(spark):
    from collections import Counter

    folder = sf("odd")
    got = Counter(rows_of(profiles.preview_limit(spark, folder, n=20)))
    every = Counter(rows_of(read_input(spark, folder, "movie_tags").select(*profiles.TAG_COLUMNS)))
    assert sum(got.values()) == 20 and all(every[k] >= v for k, v in got.items())


TAG_SCHEMA = "userId int, movieId int, tag string, timestamp_event int"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), st.sampled_from(["a", "b", " c "]),
                          st.integers(1, 6)), min_size=1, max_size=12, unique_by=lambda r: (r[0], r[3])))
def test_merging_a_table_into_itself_keeps_its_business_columns(spark, rows):
    lake = Lake.fresh(spark, "law_merge")
    bronze.load_to_bronze(lake, BRONZE_TAGS, spark.createDataFrame(rows, TAG_SCHEMA), bronze.utc_now())
    before = rows_of(lake.table(BRONZE_TAGS).select("userId", "movieId", "tag", "timestamp_event"))
    for _ in range(2):
        bronze.staged_upsert(lake, [1, 2, 3, 4], "X", 99, bronze.utc_now())
    after = rows_of(lake.table(BRONZE_TAGS).select("userId", "movieId", "timestamp_event"))
    assert after == sorted((u, m, t) for (u, m, _, t) in before)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-40000, 40000), min_size=1, max_size=30))
def test_integer_narrowing_keeps_values(spark, values):
    from lakestrata.operators import profile

    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    out = profile.apply_narrowing(df, profile.narrowing_plan(df).collect())
    assert [r.v for r in out.collect()] == values
