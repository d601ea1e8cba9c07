"""Row-level changes as pure DataFrame transformations: update, delete and merge.

None of these writes anything. :mod:`lakestrata.lake.writes` applies their results to a table by
rewriting only the partitions they touch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_PREFIX = "_src_"
MATCHED = "_matched"
INSERTED = "_inserted"


class MergeConflict(Exception):
    """Two or more source rows match one target row."""


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign columns where ``predicate`` is true, in one projection.

    Every assignment sees the old values, so ``{"a": col("b"), "b": col("a")}`` swaps them. A
    null predicate leaves the row unchanged. Adds the boolean column ``_matched``.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns]
    return df.select(*cols, hit.alias(MATCHED))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a null predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def _source_col(value: str | Column) -> Column:
    return F.col(f"{SOURCE_PREFIX}{value}") if isinstance(value, str) else value


def key_condition(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str = "") -> Column:
    """Plain equality on every key part, so a null part never matches."""
    return reduce(lambda a, b: a & b, [left[k] == right[f"{right_prefix}{k}"] for k in keys])


@dataclass
class MergeResult:
    updated: DataFrame  # target rows, with set columns assigned where matched, plus ``_matched``
    inserts: DataFrame  # source rows with no match, shaped by ``insert_values``


def find_multiple_matches(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by two or more source rows that also occur in the target: a merge must fail."""
    complete_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = (source.filter(complete_keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
                .filter(F.col("source_rows") > 1))
    return repeated.join(target.select(*keys), keys, "left_semi")


def merge(target: DataFrame, source: DataFrame, keys: list[str],
          set_on_match: dict[str, str | Column], insert_values: dict[str, str | Column]) -> MergeResult:
    """Match source rows to target rows on ``keys`` by plain equality, as ``MERGE INTO`` does.

    ``set_on_match`` maps target columns to a source column name or an expression; matched rows
    get those values and keep the rest. ``insert_values`` shapes each unmatched source row. The
    caller checks :func:`find_multiple_matches` first: with a unique source key, the left join
    keeps exactly one output row per target row.
    """
    src = source.select(*[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in source.columns],
                        F.lit(True).alias("_src_present"))
    joined = target.join(src, key_condition(target, src, keys, SOURCE_PREFIX), "left")
    hit = F.col("_src_present").isNotNull()
    cols = [F.when(hit, _source_col(set_on_match[c])).otherwise(F.col(c)).alias(c)
            if c in set_on_match else F.col(c) for c in target.columns]
    updated = joined.select(*cols, hit.alias(MATCHED))
    unmatched = source.join(target.select(*keys), key_condition(source, target.select(*keys), keys), "left_anti")
    return MergeResult(updated=updated, inserts=shape_inserts(unmatched, insert_values))


def shape_inserts(rows: DataFrame, insert_values: dict[str, str | Column]) -> DataFrame:
    """Unmatched source rows shaped for insertion: each target column from a source column or an expression."""
    src = rows.select(*[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in rows.columns])
    return src.select(*[_source_col(v).alias(k) for k, v in insert_values.items()])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that is greatest under ``order``, compared left to right.

    A grouped ``max`` of a struct keeps map-side partial aggregation, so a key holding a third
    of all rows is reduced on every executor before the shuffle instead of landing in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
