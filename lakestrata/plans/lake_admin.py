"""Catalog and upkeep jobs over a freshly loaded lake: schemas, tables, descriptions, details,
external tables, compaction and sized writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.lake.catalog import Lake, describe_columns, describe_path, table_detail
from lakestrata.lake.compaction import TARGET_FILE_BYTES, compact, partition_files, sized_append
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS, BRONZE_TAGS_STAGING, TableSpec, complete
from lakestrata.lake.writes import append, delete_rows
from lakestrata.plans.bronze import (
    RATING_FILE_COLUMNS,
    TAG_FILE_COLUMNS,
    bind_by_position,
    load_to_bronze,
    stamp_load_time,
    utc_now,
)
from lakestrata.sources.files import path_scan, read_input
from lakestrata.workspace import utc_job


def _loaded(spark: SparkSession, folder: str, name: str, specs: tuple[TableSpec, ...],
            load_time: dt.datetime | None = None) -> Lake:
    lake = Lake.fresh(spark, name)
    inputs = {BRONZE_TAGS.name: ("movie_tags", TAG_FILE_COLUMNS), BRONZE_RATINGS.name: ("movie_ratings", RATING_FILE_COLUMNS)}
    for spec in specs:
        dataset, columns = inputs[spec.name]
        load_to_bronze(lake, spec, bind_by_position(read_input(spark, folder, dataset), columns), load_time or utc_now())
    return lake


@utc_job
def list_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's schemas after the tags load: default, bronze, silver and gold, with comment and location."""
    return _loaded(spark, folder, "list_schemas", (BRONZE_TAGS,)).schemas_report()


@utc_job
def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of each lake schema after the bronze loads and the staging table exist."""
    lake = _loaded(spark, folder, "list_tables", (BRONZE_TAGS, BRONZE_RATINGS))
    lake.create_table(BRONZE_TAGS_STAGING)
    return lake.tables_report()


class DescriptionMismatch(Exception):
    """A table's description by name and by path disagree."""


@utc_job
def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze tags' columns, types, nullability and partitioning, checked to agree by name and by path."""
    lake = _loaded(spark, folder, "describe_table", (BRONZE_TAGS,))
    by_name = describe_columns(spark, lake.table_name(BRONZE_TAGS), BRONZE_TAGS)
    by_path = describe_path(spark, lake.table_path(BRONZE_TAGS), BRONZE_TAGS)
    facts = ["position", "col_name", "data_type", "is_partition"]
    if sorted(by_name.select(*facts).collect()) != sorted(by_path.select(*facts).collect()):
        raise DescriptionMismatch("bronze.tags is described differently by name and by path")
    return by_name


@utc_job
def table_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format, partition columns, files, bytes and rows of bronze ratings after its load."""
    lake = _loaded(spark, folder, "table_detail", (BRONZE_RATINGS,))
    return table_detail(spark, lake, BRONZE_RATINGS)


def register_external(lake: Lake, spec: TableSpec, layer: str = "external") -> str:
    """Register a second, external route to a lake table's files, if absent.

    It is a view over the files by their path, with the table's declared columns. Partitions are discovered at each read,
    and no table stands behind the name that could be written to. A file without rows keeps the columns readable while the
    table is empty.
    """
    lake.create_layers((layer,))
    stored = StructType([f for f in lake.table(spec).schema if f.name not in spec.partitioned_by])
    nowhere = "/".join([lake.table_path(spec), *[f"{c}=__HIVE_DEFAULT_PARTITION__" for c in spec.partitioned_by]])
    lake.spark.createDataFrame([], stored).write.mode("append").parquet(nowhere)
    name = lake.table_name(layer, spec.name)
    columns = ", ".join(f"CAST(`{c.name}` AS {c.type}) AS `{c.name}`" for c in spec.columns)
    lake.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM parquet.`{lake.table_path(spec)}`")
    return name


@utc_job
def external_table_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of bronze tags and ratings read by name, by path and through external tables,
    before and after deleting user 4 from bronze tags."""
    lake = _loaded(spark, folder, "external_table_routes", (BRONZE_TAGS, BRONZE_RATINGS))
    specs = {"tags": BRONZE_TAGS, "ratings": BRONZE_RATINGS}
    externals = {k: register_external(lake, s) for k, s in specs.items()}

    def counts() -> dict[tuple[str, str], int]:
        out = {}
        for k, s in specs.items():
            out[(k, "name")] = spark.table(lake.table_name(s)).count()
            out[(k, "path")] = path_scan(spark, lake.table_path(s)).count()
            out[(k, "external")] = spark.table(externals[k]).count()
        return out

    before = counts()
    delete_rows(lake, BRONZE_TAGS, F.col("userId") == 4)
    after = counts()
    rows = [(t, r, before[(t, r)], after[(t, r)]) for (t, r) in before]
    return spark.createDataFrame(rows, "table_name string, route string, rows bigint, rows_after_delete bigint")


@utc_job
def compact_table(spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES,
                  small_files: int = 100, load_time: dt.datetime | None = None) -> DataFrame:
    """Load ratings as many small files per partition, compact them, and return the table's rows."""
    lake = Lake.fresh(spark, "compact_table")
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    rows = stamp_load_time(bind_by_position(read_input(spark, folder, "movie_ratings"), RATING_FILE_COLUMNS),
                           load_time or utc_now())
    append(lake, BRONZE_RATINGS, complete(BRONZE_RATINGS, rows).repartition(small_files), rebalance=False)
    compact(lake, BRONZE_RATINGS, target_bytes)
    return lake.table(BRONZE_RATINGS)


@utc_job
def sized_write(spark: SparkSession, folder: str, max_records_per_file: int = 1_000_000, max_files: int = 16,
                load_time: dt.datetime | None = None) -> DataFrame:
    """Append ratings with bounded records per file, compacting partitions that gather too many files."""
    lake = Lake.fresh(spark, "sized_write")
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    rows = stamp_load_time(bind_by_position(read_input(spark, folder, "movie_ratings"), RATING_FILE_COLUMNS),
                           load_time or utc_now())
    sized_append(lake, BRONZE_RATINGS, rows, max_records_per_file, max_files)
    return lake.table(BRONZE_RATINGS)


def catalog_tables_report(dbs: DataFrame, tbls: DataFrame) -> DataFrame:
    """One row per catalog table whose schema exists, with the schema's catalog, name, comment,
    location and owners; many tables join to one schema."""
    d = dbs.select("db_id", "ctlg_name", F.col("name").alias("db_name"), F.col("desc").alias("db_desc"),
                   "db_location_uri", "owner_name", "owner_type")
    t = tbls.select("tbl_id", "db_id", "tbl_type", "tbl_name", F.col("owner").alias("tbl_owner"),
                    F.col("owner_type").alias("tbl_owner_type"))
    return t.join(d, "db_id").select("tbl_id", "ctlg_name", "db_name", "db_desc", "db_location_uri", "owner_name",
                                     "owner_type", "tbl_type", "tbl_name", "tbl_owner", "tbl_owner_type")


@utc_job
def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The metastore's tables joined to their schemas, as a catalog report."""
    return catalog_tables_report(read_input(spark, folder, "catalog_dbs"), read_input(spark, folder, "catalog_tbls"))


CATALOG_REPORT_SQL = """
SELECT t.tbl_id, d.ctlg_name, d.name AS db_name, d."desc" AS db_desc, d.db_location_uri, d.owner_name, d.owner_type,
       t.tbl_type, t.tbl_name, t.owner AS tbl_owner, t.owner_type AS tbl_owner_type
FROM catalog_tbls t JOIN catalog_dbs d ON t.db_id = d.db_id
"""


def upkeep_report(lake: Lake, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per partition: data files, bytes, rows and whether it has more files than compaction leaves."""
    most = F.ceil(F.col("bytes") / F.lit(target_bytes)) + 1
    return partition_files(lake, spec).withColumn("needs_compaction", F.col("files") > most)


@utc_job
def partition_file_report(spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """The upkeep report of bronze ratings dated by their own event time and loaded in three appends."""
    lake = Lake.fresh(spark, "partition_file_report")
    lake.create_layers()
    lake.create_table(BRONZE_RATINGS)
    rows = bind_by_position(read_input(spark, folder, "movie_ratings"), RATING_FILE_COLUMNS)
    dated = rows.withColumn("created_datetime", F.timestamp_seconds(F.coalesce("timestamp_event", F.lit(0))))
    for part in range(3):
        append(lake, BRONZE_RATINGS, dated.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part))
    return upkeep_report(lake, BRONZE_RATINGS, target_bytes).select(
        "created_date_year", "created_date_month", "files", "bytes", "rows", "needs_compaction")
