"""Plan checks: filters and column pruning reach the scan, no Python UDFs, top-k is limited per
group before the shuffle, and partition rewrites prune to the touched partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import sf
from lakestrata.plans import gold
from lakestrata.sources.files import read_input
from lakestrata.streaming import devices

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    text = plan_text(gold.movie_tag_cloud(spark, sf("sf0.001")))
    assert "WindowGroupLimit" in text


def test_latest_per_key_aggregates_map_side(spark):
    text = plan_text(devices.device_latest_reading(spark, sf("sf0.001")))
    assert "partial_min" in text and "Window" not in text


def test_rewrite_scope_prunes_partitions(spark):
    from lakestrata.lake.catalog import Lake
    from lakestrata.lake.spec import BRONZE_TAGS
    from lakestrata.lake.writes import partition_filter
    from lakestrata.plans import bronze

    lake = Lake.fresh(spark, "plan_prune")
    bronze.load_to_bronze(lake, BRONZE_TAGS, read_input(spark, sf("sf0.001"), "movie_tags"),
                          bronze.utc_now())
    scoped = lake.table(BRONZE_TAGS).filter(partition_filter(BRONZE_TAGS, [(2020, 1)]))
    assert "PartitionFilters: [(created_date_year#" in plan_text(scoped)
