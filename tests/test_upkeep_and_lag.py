"""The upkeep report and consumer lag on small made-up tables."""

from __future__ import annotations

import datetime as dt

from conftest import sf
from lakestrata.plans import lake_admin
from lakestrata.streaming.messages import group_lag


def test_upkeep_report_covers_every_row(spark):
    path = sf("odd")
    rows = lake_admin.partition_file_report(spark, path).collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{path}/movie_ratings.parquet").count()
    assert all(r.files >= 1 and r.bytes > 0 for r in rows)
    assert all(r.needs_compaction == (r.files > 2) for r in rows)  # every partition is far below the target size


def test_lag_counts_records_once_and_covers_unread_partitions(spark):
    at = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    commits = spark.createDataFrame(
        [("a", "t", 0, 9, at), ("a", "t", 0, 4, at + hour), ("b", "t", 0, 6, at), ("b", "gone", 3, 5, at)],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp")
    held = [("t", 0, o) for o in (1, 2, 4, 4, 7, 9)] + [("t", 1, 0), ("other", 0, 0)]
    lag = group_lag(commits, spark.createDataFrame(held, "topic string, partition int, offset long"))
    assert {tuple(r) for r in lag.collect()} == {
        ("a", "t", 0, 4, 9, 3), ("a", "t", 1, None, 0, 1), ("b", "t", 0, 6, 9, 2), ("b", "t", 1, None, 0, 1), ("b", "gone", 3, 5, None, 0)}
