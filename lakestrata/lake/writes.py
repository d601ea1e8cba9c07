"""The write path of lake tables: append, partition rewrite, truncate, and the audit history.

Row-level changes (update, delete, merge) are pure DataFrame transformations in
:mod:`lakestrata.operators.changes`; this module applies their result to a table:

1. find the partitions that hold changed rows and those that receive inserted rows;
2. compute the new contents of exactly those partitions and write them once, by dynamic partition
   overwrite, which puts the new files in place when all of them are complete;
3. drop the partitions that end up empty (dynamic overwrite would leave their old rows);
4. append one audit row to the table history.

This is weaker than a transactional table format: one writer at a time, no snapshot isolation
for readers, and a rewrite is not atomic across partitions. Because the changes are pure, the
same results can be written to a transactional format instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import TableSpec, complete, guard
from lakestrata.operators.changes import (
    MergeConflict,
    delete_where,
    find_multiple_matches,
    key_condition,
    merge,
    shape_inserts,
    update_where,
)
from lakestrata.workspace import count_data_files, path_exists, reserve_numbers, session_conf

HISTORY_SCHEMA = ("table_name string, version bigint, operation string, rows_inserted bigint, "
                  "rows_updated bigint, rows_deleted bigint, ts timestamp")


@dataclass
class WriteResult:
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    partitions: list[tuple] = field(default_factory=list)  # those an append wrote to


def append(lake: Lake, spec: TableSpec, df: DataFrame, operation: str = "WRITE",
           rebalance: bool = True, max_records_per_file: int | None = None) -> WriteResult:
    """Append rows by column name, computing generated columns and enforcing the spec's rules.

    An empty input writes nothing and records nothing.
    """
    rows = guard(spec, complete(spec, df))
    if rebalance and spec.partitioned_by:
        # Few well-sized files per partition, without a skew-prone hash shuffle.
        rows = rows.hint("rebalance", *spec.partitioned_by)
    obs = Observation(f"append_{spec.name}")
    parts = F.collect_set(F.struct(*spec.partitioned_by)) if spec.partitioned_by else F.array()
    rows = rows.observe(obs, F.count(F.lit(1)).alias("n"), parts.alias("parts"))
    # insertInto takes the record cap from the session, not from writer options.
    cap = {"spark.sql.files.maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else {}
    with session_conf(lake.spark, cap):
        rows.write.insertInto(lake.table_name(spec))
    result = WriteResult(rows_inserted=int(obs.get["n"]), partitions=[tuple(p) for p in obs.get["parts"]])
    if result.rows_inserted:
        record(lake, spec, operation, result)
    return result


def truncate(lake: Lake, spec: TableSpec) -> None:
    """Empty a table, keeping its definition."""
    lake.spark.sql(f"TRUNCATE TABLE {lake.table_name(spec)}")


def partition_filter(spec: TableSpec, parts: list[tuple]) -> Column:
    """A predicate selecting exactly the given partitions; Spark prunes the rest at planning.

    Values of the last partition column are listed together, so thousands of partitions make few terms.
    """
    if not parts:
        return F.lit(False)
    listed: dict[tuple, list] = {}
    for *leading, last in parts:
        listed.setdefault(tuple(leading), []).append(last)
    terms = [reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in zip(spec.partitioned_by, leading)]
                    + [F.col(spec.partitioned_by[-1]).isin(values)]) for leading, values in listed.items()]
    return reduce(lambda a, b: a | b, terms)


def rows_by_partition(spec: TableSpec, df: DataFrame) -> dict[tuple, int]:
    """Rows of ``df`` per partition; the result is bounded by the table's partition count."""
    counted = df.groupBy(*spec.partitioned_by).agg(F.count(F.lit(1)).alias("_rows")).collect()
    return {tuple(r)[:-1]: int(r["_rows"]) for r in counted}


def rewrite_partitions(lake: Lake, spec: TableSpec, new_rows: DataFrame, affected: list[tuple], operation: str,
                       result: WriteResult, file_column: str | None = None, files: int | None = None,
                       max_records_per_file: int | None = None, rebalance: bool = True) -> WriteResult:
    """Replace the contents of the ``affected`` partitions with ``new_rows`` and record ``result``.

    ``new_rows`` must hold the complete new contents of those partitions and no other rows. It may be
    computed from the table itself: a dynamic overwrite writes new files next to the old ones and puts
    them in place once all tasks are done. Rows are spread over tasks by partition and size, or, if
    ``file_column`` is given, by that number below ``files``. Without ``rebalance`` the tasks that hold
    them write them.
    """
    rows = guard(spec, complete(spec, new_rows, keep=(file_column,) if file_column else ()))
    if file_column:
        rows = rows.repartitionById(files, F.col(file_column)).select(*spec.table_order)
    elif rebalance:
        rows = rows.hint("rebalance", *spec.partitioned_by)
    obs = Observation(f"rewrite_{spec.name}")
    # The partitions that keep rows: one entry per partition.
    rows = rows.observe(obs, F.collect_set(F.struct(*spec.partitioned_by)).alias("parts"))
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    if max_records_per_file:
        settings["spark.sql.files.maxRecordsPerFile"] = str(max_records_per_file)
    with session_conf(lake.spark, settings):
        rows.write.insertInto(lake.table_name(spec), overwrite=True)
    present = {tuple(p) for p in obs.get["parts"]}
    _drop(lake, spec, [p for p in affected if tuple(p) not in present])
    record(lake, spec, operation, result)
    return result


def _drop(lake: Lake, spec: TableSpec, parts: list[tuple]) -> None:
    if parts:
        specs = ", ".join("PARTITION (" + ", ".join(f"`{c}` = {_partition_literal(v)}"
                                                     for c, v in zip(spec.partitioned_by, p)) + ")" for p in parts)
        lake.spark.sql(f"ALTER TABLE {lake.table_name(spec)} DROP IF EXISTS {specs}")


def drop_partitions(lake: Lake, spec: TableSpec, predicate: Column) -> WriteResult:
    """Delete whole partitions, chosen by a ``predicate`` on the partition columns; no row is read, only file footers."""
    hits = rows_by_partition(spec, lake.table(spec).filter(predicate))
    result = WriteResult(rows_deleted=sum(hits.values()))
    if hits:
        _drop(lake, spec, list(hits))
        record(lake, spec, "DELETE", result)
    return result


def _partition_literal(value) -> str:
    if isinstance(value, bool) or not isinstance(value, int):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


# history ---------------------------------------------------------------------------------


def _history_folder(lake: Lake, spec: TableSpec) -> str:
    return f"{lake.history_path}/{spec.layer}.{spec.name}"


def record(lake: Lake, spec: TableSpec, operation: str, result: WriteResult,
           ts: dt.datetime | None = None) -> None:
    """Append one audit row for a committed write; versions count from 0 per table and are never shared."""
    spark, folder = lake.spark, _history_folder(lake, spec)
    versions = f"{lake.history_path}/_versions/{spec.layer}.{spec.name}"
    version = reserve_numbers(spark, versions, 1, count_data_files(spark, folder))
    values = (f"{spec.layer}.{spec.name}", version, operation, result.rows_inserted, result.rows_updated,
              result.rows_deleted, ts or dt.datetime.now(dt.timezone.utc))
    names = [field.split() for field in HISTORY_SCHEMA.split(", ")]
    row = spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(values, names)])
    row.write.mode("append").parquet(folder)


def history(lake: Lake, spec: TableSpec, limit: int | None = None) -> DataFrame:
    """Past writes to a table, newest first, optionally the ``limit`` newest."""
    folder = _history_folder(lake, spec)
    if path_exists(lake.spark, folder):
        rows = lake.spark.read.schema(HISTORY_SCHEMA).parquet(folder)
    else:
        rows = lake.spark.createDataFrame([], HISTORY_SCHEMA)
    h = (rows.select("version", "operation", "rows_inserted", "rows_updated", "rows_deleted", "ts")
         .orderBy(F.desc("version")))
    return h.limit(limit) if limit is not None else h


# row-level changes on a table ---------------------------------------------------------------


def delete_rows(lake: Lake, spec: TableSpec, predicate: Column) -> WriteResult:
    """``DELETE FROM t WHERE predicate``: rewrite only the partitions holding matching rows."""
    table = lake.table(spec)
    hits = rows_by_partition(spec, table.filter(predicate))
    result = WriteResult(rows_deleted=sum(hits.values()))
    if not hits:
        record(lake, spec, "DELETE", result)
        return result
    kept = delete_where(table.filter(partition_filter(spec, list(hits))), predicate)
    # What is left of a file is written by the task that reads it, so no row is shuffled.
    return rewrite_partitions(lake, spec, kept, list(hits), "DELETE", result, rebalance=False)


def update_rows(lake: Lake, spec: TableSpec, predicate: Column, assignments: dict[str, Column],
                stamp: dict[str, Column] | None = None) -> WriteResult:
    """``UPDATE t SET … WHERE predicate``; ``stamp`` columns are set on every updated row.

    Partition columns cannot be assigned, so the touched partitions are exactly those that hold
    matching rows.
    """
    if set(assignments) & set(spec.partitioned_by):
        raise ValueError("an update may not assign partition columns")
    table = lake.table(spec)
    hits = rows_by_partition(spec, table.filter(predicate))
    result = WriteResult(rows_updated=sum(hits.values()))
    if not hits:
        record(lake, spec, "UPDATE", result)
        return result
    scope = table.filter(partition_filter(spec, list(hits)))
    changed = update_where(scope, predicate, {**assignments, **(stamp or {})})
    return rewrite_partitions(lake, spec, changed, list(hits), "UPDATE", result)


def merge_rows(lake: Lake, spec: TableSpec, source: DataFrame, keys: list[str],
               set_on_match: dict[str, str | Column], insert_values: dict[str, str | Column]) -> WriteResult:
    """``MERGE INTO t USING source ON keys WHEN MATCHED UPDATE … WHEN NOT MATCHED INSERT …``.

    Fails with :class:`MergeConflict` before writing anything when a target row would be matched
    by two or more source rows. Rewrites only the partitions holding matched rows and those that
    receive inserted rows.
    """
    with lake.staging() as stage:
        return _merge_staged(lake, spec, stage(source, f"{spec.name}_merge_source"), keys, set_on_match, insert_values, stage)


def _merge_staged(lake: Lake, spec: TableSpec, source: DataFrame, keys: list[str], set_on_match: dict[str, str | Column],
                  insert_values: dict[str, str | Column], stage: Callable[[DataFrame, str], DataFrame]) -> WriteResult:
    target = lake.table(spec)
    # One pass over the target's keys: source keys are counted first, then joined to the target's
    # keys and partition values. The matched keys are staged (bounded by the source's matches) and
    # give the touched partitions, any target row matched twice, and, by an anti join against the
    # source alone, the rows to insert; the target is not scanned again until the rewrite.
    complete_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    key_counts = source.filter(complete_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_sources"))
    matched = stage(target.select(*keys, *spec.partitioned_by).join(key_counts, keys)
                    .groupBy(*keys, *spec.partitioned_by)
                    .agg(F.max("_sources").alias("_sources"), F.count(F.lit(1)).alias("_rows")), f"{spec.name}_merge_matches")
    per_partition = matched.groupBy(*spec.partitioned_by).agg(
        F.max("_sources").alias("_most"), F.sum("_rows").alias("_rows")).collect()
    if any(r["_most"] > 1 for r in per_partition):
        example = find_multiple_matches(target, source, keys).first()
        raise MergeConflict(f"merge into {spec.layer}.{spec.name}: key {example.asDict()} "
                            "matches two or more source rows")
    touched = {tuple(r[c] for c in spec.partitioned_by) for r in per_partition}
    matched_keys = matched.select(*keys).distinct()
    unmatched = source.join(matched_keys, key_condition(source, matched_keys, keys), "left_anti")
    inserts = stage(complete(spec, shape_inserts(unmatched, insert_values)), f"{spec.name}_merge_inserts")
    added = rows_by_partition(spec, inserts)
    result = WriteResult(rows_inserted=sum(added.values()), rows_updated=sum(int(r["_rows"]) for r in per_partition))
    affected = sorted(touched | set(added))
    if not affected:
        record(lake, spec, "MERGE", result)
        return result
    updated = merge(target.filter(partition_filter(spec, affected)), source, keys, set_on_match, insert_values).updated
    new_rows = updated.select(*target.columns).unionByName(inserts.select(*target.columns))
    return rewrite_partitions(lake, spec, new_rows, affected, "MERGE", result)
