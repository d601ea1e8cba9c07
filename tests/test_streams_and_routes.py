"""Published posts, payloads that are one whole object, read-only routes, offset ranges and dropped months; rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck, sf
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_TAGS
from lakestrata.plans import lake_admin
from lakestrata.plans.bronze import load_to_bronze, utc_now
from lakestrata.streaming import devices, feed, messages


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_posts_return_whole(spark, folder):
    got = feed.publish_unkeyed_messages(spark, sf(folder))
    assert_same_rows(got.drop("partition", "offset"), duck(sf(folder), feed.PUBLISHED_POSTS_SQL))
    places = {p: sorted(r.offset for r in got.collect() if r.partition == p) for p in range(3)}
    assert sum(map(len, places.values())) == got.count() and all(o == list(range(len(o))) and o for o in places.values())


def test_a_payload_is_exactly_one_object(spark):
    good = '{"device": "d", "ts": "2024-01-02T03:04:05.678Z", "temp": 1.5, "hum": 45%s}'
    texts = {"plain": good % "", "spaced": f" {good % ''}\n", "repeated": good % ', "hum": 7, "x": 1, "x": 2', "junk": good % "" + "] junk [",
             "two": f"{good % ''}, {good % ''}", "marked": good % "" + ",0] junk [", "nothing": "", "number": "1", "cut": (good % "")[:-1], "whole": good % ".0"}
    rows = [(k, bytearray(v.encode()), dt.datetime(2024, 1, 1)) for k, v in texts.items()]
    got = {r.flow_id: r for r in devices.parse_payloads(spark.createDataFrame(rows, "flow_id string, payload binary, received_at timestamp")).collect()}
    assert {k for k, r in got.items() if r.valid} == {"plain", "spaced", "repeated", "whole"}
    assert [got[k].hum for k in ("plain", "repeated", "whole")] == [45, 7, None] and got["repeated"].temp == 1.5


def test_no_write_gets_through_an_external_route(spark):
    lake = Lake.fresh(spark, "routes")
    load_to_bronze(lake, BRONZE_TAGS, spark.createDataFrame([(1, 2, "x", 3)], "userId int, movieId int, tag string, timestamp_event int"), utc_now())
    name = lake_admin.register_external(lake, BRONZE_TAGS)
    assert spark.table(name).columns == BRONZE_TAGS.column_names and spark.table(name).count() == 1
    assert [t.tableType for t in spark.catalog.listTables(lake.schema("external"))] == ["VIEW"]
    for statement in (f"INSERT INTO {name} SELECT * FROM {name}", f"TRUNCATE TABLE {name}"):
        with pytest.raises(AnalysisException):
            spark.sql(statement)


def test_batches_with_new_offsets_do_not_read_the_table(spark, monkeypatch):
    lake = Lake.fresh(spark, "offsets")
    lake.create_layers(("bronze",))
    lake.create_table(messages.CONSUMED)
    looked = []
    real = messages.offset_ranges_filter
    monkeypatch.setattr(messages, "offset_ranges_filter", lambda r: looked.append([(x.lo, x.hi) for x in r]) or real(r))

    def land(number, first, end):
        batch = spark.range(first, end).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                               F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"), *[F.lit("x").alias(c) for c in ("key_text", "value_text", "error")])
        return messages.land_batch(lake, messages.CONSUMED, batch.union(batch), f"{lake.root}/_offsets/t", number)

    assert [land(0, 0, 10), land(1, 10, 20)] == [10, 10] and looked == []
    assert [land(1, 10, 20), land(2, 15, 30)] == [0, 10] and looked == [[(10, 19)], [(15, 19)]]
    assert lake.table(messages.CONSUMED).select("offset").distinct().count() == lake.table(messages.CONSUMED).count() == 30
