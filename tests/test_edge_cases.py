"""Hand-written edge cases for merges, parsing, profiles, constraints, identity and messages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakestrata.functions.text import mentions_any
from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_TAGS
from lakestrata.lake.writes import append, delete_rows, history, merge_rows, update_rows
from lakestrata.operators import profile
from lakestrata.operators.changes import MergeConflict, update_where
from lakestrata.plans import bronze
from lakestrata.sources.landing import parse_landing_lines
from lakestrata.streaming.messages import decode_messages

L = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
M = dt.datetime(2024, 3, 1, 9, 30, tzinfo=dt.timezone.utc)
TAG_SCHEMA = "userId int, movieId int, tag string, timestamp_event int"


def _lake_with(spark, rows):
    lake = Lake.fresh(spark, "edge")
    df = spark.createDataFrame(rows, TAG_SCHEMA)
    bronze.load_to_bronze(lake, BRONZE_TAGS, df, L)
    return lake


def _merge(lake, source_rows, spark):
    src = bronze.stamp_load_time(spark.createDataFrame(source_rows, TAG_SCHEMA), L)
    stamp = F.lit(M).cast("timestamp")
    return merge_rows(lake, BRONZE_TAGS, src, bronze.MERGE_KEY, {"tag": "tag", "modified_datetime": stamp},
                      {c: c for c in BRONZE_TAGS.column_names if c not in ("modified_datetime",)
                       and not c.startswith("created_date_")})


def _nulls_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def _rows(lake):
    return sorted(((r.userId, r.timestamp_event, r.tag, r.modified_datetime is not None)
                   for r in lake.table(BRONZE_TAGS).collect()), key=_nulls_first)


@pytest.mark.parametrize("target,source,expected", [
    ([(3, 1, "a", 10)], [(3, 1, "b", 10)], [(3, 10, "b", True)]),
    ([], [(4, 1, "b", 10)], [(4, 10, "b", False)]),
    ([(5, 1, "a", 10)], [], [(5, 10, "a", False)]),
    ([(None, 1, "a", 10)], [(None, 1, "b", 10)], [(None, 10, "a", False), (None, 10, "b", False)]),
    ([(3, 1, "a", 10)], [(3, 1, None, 10)], [(3, 10, None, True)]),
    ([(3, 1, "a", 10), (3, 2, "b", 10)], [(3, 1, "c", 10)], [(3, 10, "c", True), (3, 10, "c", True)]),
    ([], [(4, 1, "b", 10), (4, 1, "c", 10)], [(4, 10, "b", False), (4, 10, "c", False)]),
    ([(5, 1, "a", 10)], [(4, 1, "b", 10)], [(4, 10, "b", False), (5, 10, "a", False)]),
])
def test_merge_cases(spark, target, source, expected):
    lake = _lake_with(spark, target)
    _merge(lake, source, spark)
    assert sorted(_rows(lake), key=_nulls_first) == sorted(expected, key=_nulls_first)


def test_merge_with_two_source_rows_for_one_target_row_fails_and_changes_nothing(spark):
    lake = _lake_with(spark, [(3, 1, "a", 10)])
    with pytest.raises(MergeConflict):
        _merge(lake, [(3, 1, "b", 10), (3, 1, "c", 10)], spark)
    assert _rows(lake) == [(3, 10, "a", False)]
    assert [r.operation for r in history(lake, BRONZE_TAGS).collect()] == ["WRITE"]


def test_update_sees_old_values_so_assignments_swap(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = update_where(df, F.lit(True), {"a": F.col("b"), "b": F.col("a")}).collect()[0]
    assert (out.a, out.b) == (2, 1)


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    lake = _lake_with(spark, [(None, 1, "a", 10), (4, 1, "b", 11)])
    delete_rows(lake, BRONZE_TAGS, F.col("userId") == 4)
    assert _rows(lake) == [(None, 10, "a", False)]


def test_delete_that_empties_a_partition_drops_it_by_name_and_by_path(spark):
    lake = Lake.fresh(spark, "edge_drop")
    lake.create_layers()
    lake.create_table(BRONZE_TAGS)
    other = dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)
    append(lake, BRONZE_TAGS, bronze.stamp_load_time(spark.createDataFrame([(4, 1, "x", 1)], TAG_SCHEMA), other))
    append(lake, BRONZE_TAGS, bronze.stamp_load_time(spark.createDataFrame([(5, 1, "y", 2)], TAG_SCHEMA), L))
    delete_rows(lake, BRONZE_TAGS, F.col("userId") == 4)
    assert [r.userId for r in lake.table(BRONZE_TAGS).collect()] == [5]
    assert [r.userId for r in spark.read.parquet(lake.table_path(BRONZE_TAGS)).collect()] == [5]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.table_name(BRONZE_TAGS)}").collect()]
    assert parts == ["created_date_year=2024/created_date_month=1"]


def test_update_stamps_only_matching_rows_and_history_counts_them(spark):
    lake = _lake_with(spark, [(3, 1, "a", 10), (4, 1, "b", 11), (5, 1, "c", 12)])
    update_rows(lake, BRONZE_TAGS, F.col("userId").isin(3, 4), {"tag": F.lit("T")},
                stamp={"modified_datetime": F.lit(M).cast("timestamp")})
    assert _rows(lake) == [(3, 10, "T", True), (4, 11, "T", True), (5, 12, "c", False)]
    top = history(lake, BRONZE_TAGS, limit=1).collect()[0]
    assert (top.operation, top.rows_updated) == ("UPDATE", 2)


def test_write_breaking_a_rule_is_rejected_and_table_unchanged(spark):
    lake = _lake_with(spark, [(1, 1, "a", 10)])
    bad_year = (bronze.stamp_load_time(spark.createDataFrame([(2, 1, "b", 11)], TAG_SCHEMA), L)
                .withColumn("created_date_year", F.lit(1999)))
    with pytest.raises(Exception, match="created_date_year_generated"):
        append(lake, BRONZE_TAGS, bad_year)
    no_time = spark.createDataFrame([(2, 1, "b", 11)], TAG_SCHEMA).withColumn(
        "created_datetime", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception):
        append(lake, BRONZE_TAGS, no_time)
    assert _rows(lake) == [(1, 10, "a", False)]


def test_csv_field_rules(spark):
    lines = spark.createDataFrame([
        ("drop/tags.csv", 1, "userId,movieId,tag,timestamp"),
        ("drop/tags.csv", 2, '1,2,"a ""b"", c",3'),
        ("drop/tags.csv", 3, "1,2,NA,3"),
        ("drop/tags.csv", 4, "1,2,,3\r"),
        ("drop/tags.csv", 5, '1,2,"open,3'),
        ("drop/tags.csv", 6, "1, 2,x,3"),
        ("drop/tags.csv", 7, ""),
        ("drop/Tags.CSV", 2, "1,2,x,3"),
    ], "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.valid, r.tag) for r in parse_landing_lines(lines).collect()}
    assert got[("drop/tags.csv", 2)] == (True, 'a "b", c')
    assert got[("drop/tags.csv", 3)] == (True, "NA")
    assert got[("drop/tags.csv", 4)] == (True, None)
    assert got[("drop/tags.csv", 5)] == (False, None)
    assert got[("drop/tags.csv", 6)] == (False, None)
    assert ("drop/tags.csv", 7) not in got and ("drop/tags.csv", 1) not in got
    assert got[("drop/Tags.CSV", 2)] == (False, None)


def test_narrowing_bounds_are_strict(spark):
    df = spark.createDataFrame([(-127, 0, -128, 0), (126, 127, 0, 32767)], "a int, b int, c int, d int")
    got = {r.column_name: r.to_type for r in profile.narrowing_plan(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "smallint", "d": "int"}


def test_narrowing_keeps_every_value(spark):
    df = spark.createDataFrame([(1, 300, 2.5), (None, -5, None)], "a int, b bigint, c float")
    plan = profile.narrowing_plan(df).collect()
    narrowed = profile.apply_narrowing(df, plan)
    assert [tuple(r) for r in narrowed.collect()] == [tuple(r) for r in df.collect()]


def test_text_profile_uses_numeric_tags_for_mean(spark):
    df = spark.createDataFrame([("abc",), ("10",), ("2",), (None,)], "tag string")
    r = profile.describe_mixed(df).collect()[0]
    assert (r["count"], r["mean"], r["min_value"], r["max_value"]) == (3, 6.0, "10", "abc")


def test_correlation_skips_incomplete_pairs_or_counts_nulls_as_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (None, 9.0), (4.0, 7.0)], "x double, y double")
    skip = profile.correlation(df, "x", "y").collect()[0]
    zero = profile.correlation(df, "x", "y", nulls="zero").collect()[0]
    assert round(skip.corr, 6) == 0.953821 and round(skip.covar, 6) == 3.666667
    assert round(zero.corr, 6) == -0.016341 and round(zero.covar, 6) == -0.083333


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 5.0), (1.0, 3.0)], "x double, y double")
    assert profile.correlation(df, "x", "y").collect()[0].corr is None


def test_message_decoding_marks_bad_records(spark):
    # Made-up records: a null key, an empty key, a null value and an invalid UTF-8 byte.
    rows = [(None, b"v", "t", 0, 1, L), (b"", b"v", "t", 0, 2, L), (b"k", None, "t", 0, 3, L),
            (b"k", b"\xff", "t", 0, 4, L)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    got = {r.offset: (r.key_text, r.value_text, r.error) for r in decode_messages(df).collect()}
    assert got == {1: ("Null", "v", None), 2: ("", "v", None), 3: ("k", None, "null value"),
                   4: ("k", None, "invalid utf-8")}


def test_keyword_rule_matches_whole_words_only(spark):
    texts = ["#AI now", "GRÊMIO!", "said", "aiêç", "internet", "ai-driven", "Python3", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.m for r in df.select(mentions_any(F.col("text")).alias("m")).collect()]
    assert got == [True, True, False, False, False, True, False, False]


def _lines_per_file(folder) -> list[int]:
    return [sum(1 for _ in open(os.path.join(d, f))) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_record_cap_and_restart_on_one_checkpoint(spark, tmp_path):
    from lakestrata.streaming.feed import land_posts, read_landed_posts

    drop = tmp_path / "drop"
    drop.mkdir()
    # Made-up posts, one with a newline inside its text.
    posts = spark.range(25_000).select(
        F.col("id").alias("post_id"), F.lit(L).cast("timestamp").alias("posted_at"), F.lit("@a").alias("author"),
        F.lit("en").alias("lang"), F.concat(F.lit("python\nline "), F.col("id").cast("string")).alias("text"),
        F.lit(L).cast("timestamp").alias("received_at"))
    posts.coalesce(1).write.parquet(str(drop / "feed_posts.parquet"))
    from lakestrata.streaming.sources import file_stream

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land_posts(file_stream(spark, str(drop), "feed_posts"), out, ckpt)
    land_posts(file_stream(spark, str(drop), "feed_posts"), out, ckpt)
    sizes = _lines_per_file(out)
    assert max(sizes) <= 10_000 and sum(sizes) == 25_000
    assert read_landed_posts(spark, out).count() == 25_000


def test_landed_files_never_exceed_the_record_cap(spark, tmp_path):
    from lakestrata.streaming.feed import land_posts, read_landed_posts
    from lakestrata.streaming.sources import file_stream

    drop = tmp_path / "drop"
    drop.mkdir()
    # Made-up posts spread over several input files and shuffle partitions.
    posts = spark.range(30_000).select(
        F.col("id").alias("post_id"), F.lit(L).cast("timestamp").alias("posted_at"), F.lit("@a").alias("author"),
        F.lit("en").alias("lang"), F.lit("java").alias("text"), F.lit(L).cast("timestamp").alias("received_at"))
    posts.repartition(3).write.parquet(str(drop / "feed_posts.parquet"))
    out = str(tmp_path / "out")
    land_posts(file_stream(spark, str(drop), "feed_posts"), out, str(tmp_path / "ckpt"), records_per_file=4000)
    sizes = _lines_per_file(out)
    assert max(sizes) <= 4000 and sum(sizes) == 30_000
    assert read_landed_posts(spark, out).select("post_id").distinct().count() == 30_000


def test_consumer_resumes_without_loss_or_repeats_and_new_group_starts_at_earliest(spark):
    import conftest
    from lakestrata.streaming.messages import CONSUMED, consume
    from lakestrata.streaming.sources import file_stream

    folder = conftest.sf("sf0.001")
    lake = Lake.fresh(spark, "edge_consumer")
    consume(lake, file_stream(spark, folder, "topic_messages"), "g1")
    first = lake.table(CONSUMED).count()
    consume(lake, file_stream(spark, folder, "topic_messages"), "g1")
    consume(lake, file_stream(spark, folder, "topic_messages"), "g2")
    keys = lake.table(CONSUMED).select("topic", "partition", "offset")
    distinct = spark.read.parquet(f"{folder}/topic_messages.parquet").select("topic", "partition", "offset").distinct()
    assert first == keys.count() == keys.distinct().count() == distinct.count()


def test_composed_messages_follow_the_producer_layouts(spark, tmp_path):
    from lakestrata.streaming.messages import compose_messages, publish

    sent = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    frame = spark.createDataFrame([(n, sent) for n in range(3)], "n bigint, at timestamp")
    keyed = compose_messages(frame, "n", "at").collect()
    assert bytes(keyed[1].key) == b"msg-key 1"
    assert bytes(keyed[1].value) == b"payload 1 at 06/05/2024 07:08:09.123456"
    plain = compose_messages(frame, "n", "at", keyed=False).collect()
    assert plain[2].key is None and bytes(plain[2].value) == b"Test message: 2  sent at 2024/05/06 07:08:09:123"
    assert publish(compose_messages(frame, "n", "at"), "lab.keyed", out=str(tmp_path / "topic")) == 3


def test_sql_random_functions(spark):
    from lakestrata.functions.sql import register_sql_functions

    register_sql_functions(spark)
    got = spark.sql("SELECT random_between(20, 200, 0.0) a, random_between(20, 200, 0.999999) b, "
                    "random_between(NULL, 200, 0.5) c, random_pick(array('x', 'y', 'z'), 2, 0.99) d").collect()[0]
    assert (got.a, got.b, got.c, got.d) == (20, 200, None, "y")


def test_drop_lines_are_numbered_across_splits(spark, tmp_path):
    from lakestrata.sources.landing import read_drop_lines
    from lakestrata.workspace import session_conf

    drop = tmp_path / "drop"
    drop.mkdir()
    # Made-up landing files: one large enough to be split, one with carriage returns, one header only.
    big = ["userId,movieId,tag,timestamp"] + [f"{i},{i % 7},tag {i},{1_500_000_000 + i}" for i in range(3000)]
    (drop / "tags.csv").write_text("\n".join(big) + "\n")
    (drop / "ratings.csv").write_text("userId,movieId,rating,timestamp\r\n1,2,3.5,10\r\n\r\n2,3,4.0,11\r\n")
    (drop / "movies.csv").write_text("movieId,title\n")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "8192", "spark.sql.files.openCostInBytes": "0"}):
        lines = read_drop_lines(spark, str(drop))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
        splits = spark.read.text(str(drop / "tags.csv")).rdd.getNumPartitions()
    assert splits > 1
    assert [got[("tags.csv", i + 1)] for i in range(len(big))] == big
    assert got[("ratings.csv", 2)] == "1,2,3.5,10\r" and got[("ratings.csv", 3)] == "\r"
    assert got[("movies.csv", 1)] == "movieId,title"
    parsed = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r for r in parse_landing_lines(lines).collect()}
    assert parsed[("ratings.csv", 4)].rating == 4.0 and ("ratings.csv", 3) not in parsed
    assert sum(1 for k in parsed if k[0] == "tags.csv") == 3000


def test_existing_table_with_another_spec_is_refused(spark):
    from lakestrata.lake.catalog import SpecMismatch
    from lakestrata.lake.spec import BRONZE_RATINGS, TableSpec

    lake = Lake.fresh(spark, "edge_spec")
    lake.create_layers()
    lake.create_table(BRONZE_TAGS)
    lake.create_table(BRONZE_TAGS)
    impostor = TableSpec("bronze", "tags", BRONZE_RATINGS.columns, BRONZE_RATINGS.partitioned_by)
    with pytest.raises(SpecMismatch):
        lake.create_table(impostor)


def test_device_landing_restart_neither_loses_nor_repeats(spark, tmp_path):
    import conftest
    from lakestrata.streaming.devices import land_payloads
    from lakestrata.streaming.sources import file_stream

    folder = conftest.sf("sf0.001")
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    land_payloads(file_stream(spark, folder, "device_payloads"), out, ckpt)
    land_payloads(file_stream(spark, folder, "device_payloads"), out, ckpt)
    landed = spark.read.parquet(out)
    source = spark.read.parquet(f"{folder}/device_payloads.parquet")
    assert landed.count() == landed.select("flow_id").distinct().count() == source.count()
    assert landed.select("flow_id", "payload").exceptAll(source.select("flow_id", "payload")).isEmpty()


def test_drop_folder_ingest_loads_bronze_and_quarantines_the_rest(spark, tmp_path):
    from lakestrata.lake.spec import BRONZE_RATINGS
    from lakestrata.plans.landing import ingest_drop_folder

    drop = tmp_path / "drop"
    drop.mkdir()
    # Made-up landing files: good and bad rating lines, and a file whose name has no schema.
    (drop / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.5,100\n2,11,five,101\n3,12,3.0,102\n")
    (drop / "movies.csv").write_text("movieId,title\n10,Heat\n")
    lake = Lake.fresh(spark, "edge_drop_ingest")
    parsed = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.valid for r in ingest_drop_folder(lake, str(drop), L).collect()}
    assert parsed == {("ratings.csv", 2): True, ("ratings.csv", 3): False, ("ratings.csv", 4): True,
                      ("movies.csv", 2): False}
    assert sorted(r.userId for r in lake.table(BRONZE_RATINGS).collect()) == [1, 3]
    assert lake.table(BRONZE_TAGS).count() == 0
    quarantined = spark.read.parquet(f"{lake.root}/_quarantine/landing").collect()
    assert sorted((r.file_name.rsplit("/", 1)[-1], r.line) for r in quarantined) == [
        ("movies.csv", "10,Heat"), ("ratings.csv", "2,11,five,101")]
    unknown = spark.read.parquet(f"{lake.root}/_quarantine/unknown_files").collect()
    assert [(r.file_name.rsplit("/", 1)[-1], r.lines) for r in unknown] == [("movies.csv", 2)]


def _csv_line(fields):
    import csv
    import io

    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab ,"çé\t')), max_size=8), min_size=1, max_size=20))
def test_landing_tag_fields_round_trip(spark, tags):
    # Made-up tag texts full of commas and quotes, written by Python's csv module.
    rows = [("drop/tags.csv", 1, "userId,movieId,tag,timestamp")]
    rows += [("drop/tags.csv", i + 2, _csv_line([str(i), "7", t, "100"])) for i, t in enumerate(tags)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.valid, r.tag) for r in parse_landing_lines(lines).collect()}
    for i, t in enumerate(tags):
        assert got[i + 2] == (True, t if t != "" else None)


def test_second_tag_change_run_keeps_business_columns_of_complete_keys(spark):
    import conftest
    from conftest import rows_of
    from lakestrata.sources.files import read_input

    folder = conftest.sf("sf0.001")
    lake = Lake.fresh(spark, "edge_twice")
    rows = bronze.bind_by_position(read_input(spark, folder, "movie_tags"), bronze.TAG_FILE_COLUMNS)
    bronze.load_to_bronze(lake, BRONZE_TAGS, rows, L)
    updates = read_input(spark, folder, "tag_updates").filter("userId IS NOT NULL AND timestamp_event IS NOT NULL")
    business = ["userId", "movieId", "tag", "timestamp_event", "created_datetime"]
    bronze.apply_tag_changes(lake, updates, M)
    first = rows_of(lake.table(BRONZE_TAGS).select(*business))
    bronze.apply_tag_changes(lake, updates, M)
    assert rows_of(lake.table(BRONZE_TAGS).select(*business)) == first
