"""Dropped files reach gold once each, however they are spread over runs and wherever a run stops."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck, rows_of, sf
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, GOLD_MOVIE_STATS, SILVER_TAGS
from lakestrata.plans import drops

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_its_sql(spark, folder):
    assert_same_rows(drops.landing_to_gold(spark, sf(folder)), duck(sf(folder), drops.LANDING_TO_GOLD_SQL))


def _lines(spark, files):
    return spark.createDataFrame([(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)],
                                 "file_name string, line_no long, line string")


# Made-up files, with repeated rows, broken lines and a name without a schema.
FILES = {"a/tags.csv": ["h", "1,7,old,10", "1,7,old,10", "2,8,x,11", "broken"], "a/ratings.csv": ["h", "1,7,4.0,10", "3,9,2.0,12"],
         "b/ratings.csv": ["h", "1,7,1.0,20", "3,9,9.0,13"], "b/tags.csv": ["h", "5,7,new,30"], "notes.csv": ["h", "1,2"], "c/tags.csv": ["h"]}


def _state(lake):
    return [rows_of(lake.table(s).drop("created_datetime", "refreshed_at")) for s in (BRONZE_TAGS, BRONZE_RATINGS, SILVER_TAGS, GOLD_MOVIE_STATS)]


@pytest.fixture(scope="module")
def at_once(spark):
    lake = Lake.fresh(spark, "at_once")
    assert drops.load_new_files(lake, _lines(spark, FILES), T) == 6
    return lake


def test_spread_over_runs(spark, at_once):
    lake = Lake.fresh(spark, "spread")
    assert {r.movieId: tuple(r)[1:5] for r in at_once.table(GOLD_MOVIE_STATS).collect()} == {7: (1, 1.0, 2, 2), 8: (0, None, 1, 1), 9: (1, 2.0, 0, 0)}
    first = {n: t for n, t in FILES.items() if n.startswith("a/")}
    assert drops.load_new_files(lake, _lines(spark, first), T) == 2
    assert drops.load_new_files(lake, _lines(spark, FILES), T) == 4  # at the same time, as clocks may say
    assert drops.load_new_files(lake, _lines(spark, FILES), T) == 0
    assert _state(lake) == _state(at_once)
    assert rows_of(drops.quarantined_lines(lake)) == [("a/tags.csv", 5, "broken")]
    assert [r.file_name for r in drops.loaded_files(lake).where(~F.col("known")).collect()] == ["notes.csv"]


@pytest.mark.parametrize("step", ["load_to_bronze", "refresh_movies", "refresh_movie_stats"])
def test_a_stopped_run_is_completed(spark, at_once, monkeypatch, step):
    lake, real, calls = Lake.fresh(spark, "stopped"), getattr(drops, step), []

    def stops(*args):
        calls.append(step)
        if len(calls) == (2 if step == "load_to_bronze" else 1):
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(drops, step, stops)
    with pytest.raises(RuntimeError):
        drops.load_new_files(lake, _lines(spark, FILES), T)
    monkeypatch.setattr(drops, step, real)
    assert drops.load_new_files(lake, _lines(spark, FILES), T) == 0
    assert _state(lake) == _state(at_once)
