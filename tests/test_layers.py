"""Changes and erasures carried through all layers: equal to a full build, and no wider than they need to be."""

from __future__ import annotations

import datetime as dt
import glob

import duckdb
import pytest
from conftest import assert_same_rows, duck, rows_of, sf

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, GOLD_MOVIE_STATS, SILVER_RATINGS, SILVER_TAGS
from lakestrata.lake.writes import history
from lakestrata.plans import layers
from lakestrata.plans.gold import movie_stats

T = [dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc) for day in range(1, 6)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(layers.gold_incremental_refresh, layers.GOLD_INCREMENTAL_REFRESH_SQL), (layers.user_erasure, layers.USER_ERASURE_SQL)])
def test_job_matches_its_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, sf(folder)), duck(sf(folder), sql))


@pytest.fixture
def lake(spark):
    """A small made-up lake: movie 7 has only user 4's tag, movie 8 others' too, movie 9 only ratings."""
    tags = [(4, 7, "mine", 10), (4, 8, "mine", 11), (5, 8, " both ", 12), (5, 8, "both", 12), (6, 3, "old", 13), (None, 8, "nobody", 14), (6, None, "x", None)]
    ratings = [(4, 8, 4.0, 10), (5, 8, 2.0, 11), (5, 9, 5.0, 12), (6, 9, 9.5, 13), (None, 9, 1.0, 14)] + [(5, m, 3.0, m) for m in range(100, 200)]
    lake = Lake.fresh(spark, "layers")
    layers.build_layers(lake, spark.createDataFrame(tags, "userId int, movieId int, tag string, timestamp_event int"),
                        spark.createDataFrame(ratings, "userId int, movieId int, rating float, timestamp_event int"), T[0])
    return lake


def _files(lake, spec):
    return set(glob.glob(f"{lake.table_path(spec).removeprefix('file:')}/**/part-*", recursive=True))


def _stats(lake):
    return {r.movieId: tuple(r)[1:5] for r in lake.table(GOLD_MOVIE_STATS).collect()}


def test_changes_rewrite_only_the_movies_they_touch(spark, lake):
    changes = "batch_id long, userId int, movieId int, tag string, timestamp_event int, received_at timestamp"
    updates = spark.createDataFrame([(1, 6, 3, "new", 13, T[1]), (1, 5, 8, "both", 12, T[1]), (1, 4, 7, " ", 10, T[1]), (1, None, 9, "x", 1, T[1])], changes)
    files = _files(lake, GOLD_MOVIE_STATS)
    result = layers.carry_tag_changes(lake, updates, T[1])
    # Movie 3 keeps its row, 7 loses its only tag, 8 gets the tag it had.
    assert (result.rows_inserted, result.rows_updated, result.rows_deleted) == (0, 1, 1)
    assert {r.movieId for r in layers.refreshed_movie_stats(lake, T[1]).filter("refreshed").collect()} == {3} and 7 not in _stats(lake)
    assert len(files - _files(lake, GOLD_MOVIE_STATS)) <= 2 < len(files)
    assert rows_of(lake.table(GOLD_MOVIE_STATS).drop("refreshed_at", "movie_bucket")) == rows_of(movie_stats(lake.table(SILVER_RATINGS), lake.table(SILVER_TAGS)))
    files = _files(lake, GOLD_MOVIE_STATS), _files(lake, SILVER_TAGS)
    layers.carry_tag_changes(lake, updates, T[2])
    assert layers.refreshed_movie_stats(lake, T[2]).filter("refreshed").count() == 0
    assert (_files(lake, GOLD_MOVIE_STATS), _files(lake, SILVER_TAGS)) == files


def test_a_refresh_that_stopped_halfway_is_made_good(spark, lake, monkeypatch):
    updates = spark.createDataFrame([(1, 6, 3, "new", 13, T[1]), (1, 9, 50, "first", 99, T[1])], "batch_id long, userId int, movieId int, tag string, timestamp_event int, received_at timestamp")
    real = layers.rewrite_partitions

    def stops(lake, spec, *rest):
        if spec is SILVER_TAGS:
            raise RuntimeError("stopped")
        return real(lake, spec, *rest)

    monkeypatch.setattr(layers, "rewrite_partitions", stops)
    with pytest.raises(RuntimeError):
        layers.carry_tag_changes(lake, updates, T[1])
    monkeypatch.setattr(layers, "rewrite_partitions", real)
    layers.carry_tag_changes(lake, updates, T[2])
    assert {r.tag for r in lake.table(SILVER_TAGS).filter("movieId in (3, 50)").collect()} == {"new", "first"} and _stats(lake)[50] == (0, None, 1, 1)


def test_an_erasure_searches_silver_once_for_the_movies(spark, lake, monkeypatch):
    real, plans = layers.refresh_movie_stats, []

    def watched(lake, movies, *rest):
        plans.append((movies._jdf.queryExecution().optimizedPlan().toString(), sorted(r.movieId for r in movies.collect())))
        return real(lake, movies, *rest)

    monkeypatch.setattr(layers, "refresh_movie_stats", watched)
    layers.erase_users(lake, [4], T[1])
    (plan, movies), = plans
    assert movies == [7, 8] and "userId" not in plan


def test_no_file_holds_an_erased_user(spark, lake):
    held = (BRONZE_TAGS, BRONZE_RATINGS, SILVER_TAGS, SILVER_RATINGS)
    others = [rows_of(lake.table(s).filter("userId is null or userId <> 4")) for s in held]
    updates = spark.createDataFrame([(1, 4, 7, "again", 10, T[1])], "batch_id long, userId int, movieId int, tag string, timestamp_event int, received_at timestamp")
    layers.carry_tag_changes(lake, updates, T[1])
    report = {r.table_name: tuple(r)[1:] for r in layers.erase_users(lake, [4], T[2]).collect()}
    assert report == {"bronze.tags": (7, 5, 0), "bronze.ratings": (105, 104, 0), "silver.tags": (4, 2, 0), "silver.ratings": (103, 102, 0), "gold.movie_stats": (104, 103, 1)}
    assert [rows_of(lake.table(s).drop("modified_datetime")) for s in held] == [[r[:-1] if s.layer == "bronze" else r for r in rows] for s, rows in zip(held, others)] and _stats(lake)[8] == (1, 2.0, 1, 1)
    found = [f for f in glob.glob(f"{lake.root.removeprefix('file:')}/**/*.parquet", recursive=True)
             if "userId" in duckdb.sql(f"SELECT * FROM read_parquet('{f}', hive_partitioning = false)").columns]
    assert found and all(duckdb.sql(f"SELECT count(*) FROM read_parquet('{f}') WHERE userId = 4").fetchall() == [(0,)] for f in found)
    assert all(history(lake, s, 1).first().operation == "DELETE" for s in held)
    files = [_files(lake, s) for s in layers.LAYERED]
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in layers.erase_users(lake, [4], T[3]).collect())
    assert [_files(lake, s) for s in layers.LAYERED] == files
