"""A lake: bronze, silver and gold schemas in Spark's catalog, each with its own folder.

Tables are managed Parquet tables inside schemas that have a ``LOCATION``, so a table's files sit
at ``<root>/<layer>/<table>``. A lake may carry a schema-name prefix, which keeps several lakes
apart in one catalog; reports name schemas by their layer.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.lake.spec import DIGEST, LAYER_COMMENTS, TableSpec
from lakestrata.workspace import new_run_folder, remove_folder, run_tag

LAYERS = ("bronze", "silver", "gold")


class SpecMismatch(Exception):
    """An existing table disagrees with the spec it is opened with."""


@dataclass
class Lake:
    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Lake:
        """A new, empty lake in its own folder under the shared root, with its own schema names."""
        return cls(spark, new_run_folder(spark, name), prefix=f"{name[:20]}_{run_tag()}_")

    # names and paths -------------------------------------------------------------------

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, spec_or_layer: TableSpec | str, table: str | None = None) -> str:
        if isinstance(spec_or_layer, TableSpec):
            return f"`{self.schema(spec_or_layer.layer)}`.`{spec_or_layer.name}`"
        return f"`{self.schema(spec_or_layer)}`.`{table}`"

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table_path(self, spec: TableSpec) -> str:
        return f"{self.layer_path(spec.layer)}/{spec.name}"

    def scratch(self, what: str) -> str:
        """A new folder for intermediate files of this lake."""
        return new_folder(f"{self.root}/_scratch/{what}")

    @contextlib.contextmanager
    def staging(self) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
        """A function that writes a DataFrame once and reads it back; the copies are removed when the block ends."""
        made = []

        def stage(df: DataFrame, what: str) -> DataFrame:
            made.append(self.scratch(what))
            df.write.parquet(made[-1])
            return self.spark.read.schema(df.schema).parquet(made[-1])

        try:
            yield stage
        finally:
            for path in made:
                remove_folder(self.spark, path)

    @property
    def history_path(self) -> str:
        return f"{self.root}/_history"

    # definition ------------------------------------------------------------------------

    def create_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create each layer's schema once, with its comment and location."""
        for layer in layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{self.schema(layer)}` "
                f"COMMENT '{LAYER_COMMENTS.get(layer, layer)}' LOCATION '{self.layer_path(layer)}'")

    def create_table(self, spec: TableSpec) -> str:
        """Create the table from its spec if absent; fail if an existing table differs."""
        name = self.table_name(spec)
        if self.exists(spec):
            self.check_spec(spec)
        else:
            self.spark.sql(spec.ddl(name))
        return name

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema(spec.layer)}.{spec.name}")

    def check_spec(self, spec: TableSpec) -> None:
        cols = self.spark.catalog.listColumns(f"{self.schema(spec.layer)}.{spec.name}")
        have = [(c.name, c.dataType.lower(), bool(c.isPartition)) for c in cols]
        want = [(n, _sql_type(spec.column(n).type), n in spec.partitioned_by) for n in spec.table_order]
        if have != want:
            raise SpecMismatch(f"{spec.layer}.{spec.name} exists as {have}, spec says {want}")
        kept = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.table_name(spec)}").collect()}
        if kept.get(DIGEST, spec.digest) != spec.digest:
            raise SpecMismatch(f"{spec.layer}.{spec.name} exists with other rules, defaults or comments than its spec")

    def table(self, spec: TableSpec) -> DataFrame:
        """The table in the spec's column order."""
        return self.spark.table(self.table_name(spec)).select(*spec.column_names)

    # reports ---------------------------------------------------------------------------

    def schemas_report(self) -> DataFrame:
        """One row per schema of this lake, and ``default``: namespace, comment, location."""
        rows = [("default",) + _describe_schema(self.spark, "default")]
        for layer in LAYERS:
            if self.spark.catalog.databaseExists(self.schema(layer)):
                rows.append((layer,) + _describe_schema(self.spark, self.schema(layer)))
        return self.spark.createDataFrame(rows, "namespace string, comment string, location string")

    def tables_report(self, layers: tuple[str, ...] = LAYERS) -> DataFrame:
        """One row per table in the lake's layers: namespace, table_name, is_temporary."""
        rows = []
        for layer in layers:
            if not self.spark.catalog.databaseExists(self.schema(layer)):
                continue
            for t in self.spark.catalog.listTables(self.schema(layer)):
                if not t.isTemporary:
                    rows.append((layer, t.name, False))
        return self.spark.createDataFrame(rows, "namespace string, table_name string, is_temporary boolean")


def new_folder(base: str) -> str:
    import uuid

    return f"{base}-{uuid.uuid4().hex[:12]}"


def _describe_schema(spark: SparkSession, schema: str) -> tuple[str | None, str | None]:
    info = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE SCHEMA EXTENDED `{schema}`").collect()}
    return info.get("Comment"), info.get("Location")


_TYPE_NAMES = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def _sql_type(text: str) -> str:
    """The catalog's lower-case name of a declared type."""
    t = text.strip().lower()
    return _TYPE_NAMES.get(t, t)


def describe_columns(spark: SparkSession, qualified_name: str, spec: TableSpec) -> DataFrame:
    """Columns of a catalog table in spec order: position, name, type, nullability, partitioning, comment."""
    cols = {c.name: c for c in spark.catalog.listColumns(qualified_name)}
    rows = []
    for i, name in enumerate(spec.column_names, start=1):
        c = cols[name]
        rows.append((i, name, c.dataType.lower(), spec.column(name).nullable, bool(c.isPartition), c.description))
    return spark.createDataFrame(
        rows, "position int, col_name string, data_type string, nullable boolean, is_partition boolean, comment string")


def describe_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The same description read from the table's files: types from Parquet, partitions from folders.

    Partition columns are found by walking down one ``name=value`` folder per level, so the Spark
    driver lists a handful of folders however many files the table holds.
    """
    schema = spark.read.parquet(path).schema
    partition_names = set(partition_folders(spark, path))
    rows = []
    for i, name in enumerate(spec.column_names, start=1):
        f = schema[name]
        rows.append((i, name, f.dataType.simpleString(), spec.column(name).nullable,
                     name in partition_names, spec.column(name).comment))
    return spark.createDataFrame(
        rows, "position int, col_name string, data_type string, nullable boolean, is_partition boolean, comment string")


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition column names of a folder-partitioned table, outermost first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    current = jvm.org.apache.hadoop.fs.Path(path)
    fs = current.getFileSystem(conf)
    names: list[str] = []
    while True:
        child = next((st for st in fs.listStatus(current)
                      if st.isDirectory() and "=" in st.getPath().getName()
                      and not st.getPath().getName().startswith(("_", "."))), None)
        if child is None:
            return names
        names.append(child.getPath().getName().split("=", 1)[0])
        current = child.getPath()


def table_detail(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """Format, partition columns, data-file count, bytes, row count and location of a lake table.

    File facts come from the scan's ``_metadata`` column, aggregated on the executors.
    """
    t = spark.table(lake.table_name(spec))
    files = (t.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
             .groupBy("p").agg(F.max("s").alias("s"), F.count("*").alias("n")))
    agg = files.agg(F.count("*").alias("num_files"), F.sum("s").alias("size_in_bytes"),
                    F.sum("n").alias("num_rows"))
    return agg.select(
        F.lit(f"{spec.layer}.{spec.name}").alias("table_name"),
        F.lit("parquet").alias("format"),
        F.array(*[F.lit(p) for p in spec.partitioned_by]).alias("partition_columns"),
        F.col("num_files").cast("bigint"),
        F.coalesce(F.col("size_in_bytes"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.coalesce(F.col("num_rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.lit(lake.table_path(spec)).alias("location"),
    )
