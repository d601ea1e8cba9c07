"""Streams over many files, strict parsing, and promises of the lake's tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, sf
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake, SpecMismatch
from lakestrata.lake.spec import BRONZE_TAGS, ColumnSpec, TableSpec
from lakestrata.plans.lake_admin import register_external
from lakestrata.sources.landing import split_fields
from lakestrata.streaming import devices, feed, messages
from lakestrata.streaming.sources import file_stream


def _one_file_per_batch(spark, folder, name):
    return file_stream(spark, folder, name, max_bytes_per_batch=1)


@pytest.mark.parametrize("job, sql, name", [
    (feed.keyword_feed_landing, feed.KEYWORD_FEED_LANDING_SQL, "feed_posts"),
    (messages.message_consumer, messages.MESSAGE_CONSUMER_SQL, "topic_messages")])
def test_many_batches_give_the_rows_of_one(spark, tmp_path, monkeypatch, job, sql, name):
    # Rows spread at random: late posts, and copies of one record in several files.
    rows = spark.read.parquet(f"{sf('sf0.001')}/{name}.parquet")
    rows.unionAll(rows.limit(50)).repartition(5, F.rand(3)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for module in (feed, messages):
        monkeypatch.setattr(module, "file_stream", _one_file_per_batch)
    assert_same_rows(job(spark, str(tmp_path)), duck(sf("sf0.001"), sql))


def test_landed_lines_with_empty_and_very_long_fields(spark):
    long = "a,b" * 40_000
    lines = [",2,x,3", ",,,", f'1,2,"{long}",3', '1,"a""b",', 'a"b,1', '"open']
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line")).alias("f")).collect()]
    assert got[:4] == [[None, "2", "x", "3"], [None] * 4, ["1", "2", long, "3"], ["1", 'a"b', None]]
    assert got[5] is None


def test_payloads_are_one_object_with_true_integers(spark):
    good = '{"device": "d", "ts": "2020-01-01T00:00:00.000Z", "temp": 1.5, "hum": %s}'
    texts = [good % 45, good % "45.0", good % 45 + " more", good % 45 + good % 45, good % 45 + "," + good % 45]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "flow_id string, t string").select(
        "flow_id", F.to_binary("t", F.lit("utf-8")).alias("payload"), F.current_timestamp().alias("received_at"))
    got = [(r.valid, r.hum) for r in devices.parse_payloads(rows).orderBy("flow_id").collect()]
    assert got == [(True, 45), (True, None)] + [(False, None)] * 3


def test_tables_refuse_another_spec_and_external_routes_refuse_writes(spark):
    lake = Lake.fresh(spark, "promises")
    lake.create_layers()
    columns = (ColumnSpec("a", "INT"), ColumnSpec("b", "INT", nullable=False))
    lake.create_table(TableSpec("bronze", "t", columns))
    lake.create_table(TableSpec("bronze", "t", columns))
    with pytest.raises(SpecMismatch):
        lake.create_table(TableSpec("bronze", "t", (columns[0], ColumnSpec("b", "INT"))))
    lake.create_table(BRONZE_TAGS)
    name = register_external(lake, BRONZE_TAGS)
    with pytest.raises(Exception, match="(?i)view"):
        spark.sql(f"INSERT INTO {name} SELECT * FROM {name}")
