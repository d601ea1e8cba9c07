"""Every job stated in plain SQL gives the same rows as that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck, sf
from lakestrata.plans import bronze
from lakestrata.streaming import  messages

FOLDERS = ["sf0.001", "odd"]


L = dt.datetime(2023, 12, 31, 23, 30, 0, tzinfo=dt.timezone.utc)
M = dt.datetime(2024, 2, 29, 12, 0, 0, 123000, tzinfo=dt.timezone.utc)


def _t(x: dt.datetime) -> str:
    return x.strftime("%Y-%m-%d %H:%M:%S.%f")


@pytest.mark.parametrize("folder", FOLDERS)
def test_tags_load_stamps_every_row(spark, folder):
    got = bronze.tags_csv_to_bronze(spark, sf(folder), load_time=L)
    assert_same_rows(got, duck(sf(folder), bronze.TAGS_CSV_TO_BRONZE_SQL_TEMPLATE.format(load_time=_t(L))))


def test_ratings_load_stamps_every_row(spark):
    got = bronze.ratings_csv_to_bronze(spark, sf("sf0.001"), load_time=L)
    assert_same_rows(got, duck(sf("sf0.001"), bronze.RATINGS_CSV_TO_BRONZE_SQL_TEMPLATE.format(load_time=_t(L))))


def test_staged_upsert_matches_its_sql(spark):
    got = bronze.staged_tag_upsert(spark, sf("sf0.001"), load_time=L, merge_time=M)
    want = duck(sf("sf0.001"), bronze.STAGED_TAG_UPSERT_SQL_TEMPLATE.format(load_time=_t(L), merge_time=_t(M)))
    assert_same_rows(got, want)
    assert got.count() == 1000


def test_staged_upsert_fails_on_repeated_staged_keys_and_keeps_table(spark):
    # In the odd tables users 3 and 4 repeat merge keys, so two staged rows match one target row.
    from lakestrata.lake.catalog import Lake
    from lakestrata.lake.spec import BRONZE_TAGS
    from lakestrata.operators.changes import MergeConflict
    from lakestrata.sources.files import read_input

    lake = Lake.fresh(spark, "upsert_conflict")
    rows = bronze.bind_by_position(read_input(spark, sf("odd"), "movie_tags"), bronze.TAG_FILE_COLUMNS)
    bronze.load_to_bronze(lake, BRONZE_TAGS, rows, L)
    with pytest.raises(MergeConflict):
        bronze.staged_upsert(lake, [3, 4], "TERROR", 4, M)
    after_delete = rows.filter("userId IS NULL OR userId <> 4").count()
    assert lake.table(BRONZE_TAGS).count() == after_delete


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_updates_upsert_matches_its_sql(spark, folder):
    got = bronze.tag_updates_upsert(spark, sf(folder), load_time=L, merge_time=M)
    want = duck(sf(folder), bronze.TAG_UPDATES_UPSERT_SQL_TEMPLATE.format(load_time=_t(L), merge_time=_t(M)))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_retention_keeps_recent_rows(spark, folder):
    now = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
    got = messages.message_retention(spark, sf(folder), now=now)
    assert_same_rows(got, duck(sf(folder), messages.MESSAGE_RETENTION_SQL_TEMPLATE.format(now=_t(now))))
