"""Landing jobs: ingest dropped CSV files into bronze tables and report on each file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.lake.catalog import Lake
from lakestrata.lake.spec import BRONZE_RATINGS, BRONZE_TAGS
from lakestrata.plans.bronze import load_to_bronze, utc_now
from lakestrata.sources.files import read_input
from lakestrata.sources.landing import LANDING_SCHEMAS, file_kind, file_report, file_state, parse_csv_files, parse_landing_lines
from lakestrata.workspace import utc_job

RESULT_COLUMNS = ["file_name", "line_no", "kind", "valid", "userId", "movieId", "tag", "rating", "timestamp_event"]
SPECS = {"tags": BRONZE_TAGS, "ratings": BRONZE_RATINGS}


def ingest_drop(lake: Lake, lines: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Parse landed lines once, quarantine invalid ones, append valid rows to bronze by kind.

    Returns the parsed lines. Files whose name has no schema load nothing; they are listed in
    the quarantine with all their data lines.
    """
    spark = lake.spark
    staged_path = lake.scratch("landing_parsed")
    parse_landing_lines(lines).write.parquet(staged_path)
    parsed = spark.read.parquet(staged_path)
    (parsed.filter(~F.col("valid")).select("file_name", "line_no", F.col("_raw").alias("line"), "kind")
     .write.mode("append").parquet(f"{lake.root}/_quarantine/landing"))
    # Files whose name has no schema, one row each, with the data lines left unloaded.
    (lines.filter(file_kind(F.col("file_name")).isNull()).groupBy("file_name")
     .agg(F.count(F.lit(1)).alias("lines")).write.mode("append").parquet(f"{lake.root}/_quarantine/unknown_files"))
    for kind, (_, schema) in {v[0]: (k, v[1]) for k, v in LANDING_SCHEMAS.items()}.items():
        rows = parsed.filter(F.col("valid") & (F.col("kind") == kind)).select(*[c for c, _ in schema])
        load_to_bronze(lake, SPECS[kind], rows, load_time)
    return parsed.select(*RESULT_COLUMNS)


@utc_job
def landing_drop_ingest(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Parse dropped CSV files, pick each file's schema by name, load valid rows, quarantine the rest."""
    lake = Lake.fresh(spark, "landing_drop_ingest")
    return ingest_drop(lake, read_input(spark, folder, "landing_lines"), load_time or utc_now())


@utc_job
def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropped file: the schema it got and how many of its lines loaded or were quarantined."""
    return file_report(read_input(spark, folder, "landing_lines"))


_FIELD = """(?:"(?:[^"]|"")*"|[^,"]*)"""
_PARSE_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS txt,
                  CASE regexp_extract(file_name, '[^/]*$') WHEN 'tags.csv' THEN 'tags'
                                                            WHEN 'ratings.csv' THEN 'ratings' END AS kind
           FROM landing_lines),
d AS (SELECT * FROM l WHERE line_no > 1 AND txt <> ''),
s AS (SELECT *, CASE WHEN regexp_full_match(txt, '{_FIELD}(?:,{_FIELD})*')
                     THEN list_transform(regexp_extract_all(txt, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
                                         lambda t: nullif(replace(CASE WHEN starts_with(t, '"') THEN t[2:-2] ELSE t END,
                                                             '""', '"'), '')) END AS f
      FROM d),
c AS (SELECT *, f IS NOT NULL AND len(f) = 4 AS fourf FROM s),
t AS (SELECT *,
        fourf AND (f[1] IS NULL OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
              AND (f[2] IS NULL OR (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
              AND (f[4] IS NULL OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
              AS common_ok,
        f[3] IS NULL OR (regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                         AND TRY_CAST(f[3] AS FLOAT) IS NOT NULL) AS float_ok
      FROM c),
v AS (SELECT *, coalesce(CASE kind WHEN 'tags' THEN common_ok WHEN 'ratings' THEN common_ok AND float_ok END, false)
                AS valid FROM t)
"""

LANDING_DROP_INGEST_SQL = _PARSE_SQL + """
SELECT file_name, line_no, kind, valid,
       CASE WHEN valid THEN TRY_CAST(f[1] AS INTEGER) END AS userId,
       CASE WHEN valid THEN TRY_CAST(f[2] AS INTEGER) END AS movieId,
       CASE WHEN valid AND kind = 'tags' THEN f[3] END AS tag,
       CASE WHEN valid AND kind = 'ratings' THEN TRY_CAST(f[3] AS FLOAT) END AS rating,
       CASE WHEN valid THEN TRY_CAST(f[4] AS INTEGER) END AS timestamp_event
FROM v
"""

LANDING_FILE_REPORT_SQL = _PARSE_SQL + """
, agg AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE valid) AS valid_lines FROM v
          GROUP BY file_name)
SELECT f.file_name, f.kind, f.lines, coalesce(a.data_lines, 0) AS data_lines, coalesce(a.valid_lines, 0) AS valid_lines,
       coalesce(a.data_lines, 0) - coalesce(a.valid_lines, 0) AS invalid_lines
FROM (SELECT file_name, any_value(kind) AS kind, count(*) AS lines FROM l GROUP BY file_name) f
LEFT JOIN agg a ON f.file_name = a.file_name
"""


def ingest_drop_folder(lake: Lake, drop_folder: str, load_time: dt.datetime | None = None,
                       name_glob: str = "*.csv") -> DataFrame:
    """Ingest the CSV files dropped in a folder on any file system Spark reads (HDFS, object
    storage, SFTP through a Hadoop file system): lines are numbered per file, then parsed, loaded
    and quarantined as by :func:`ingest_drop`."""
    from lakestrata.sources.landing import read_drop_lines

    return ingest_drop(lake, read_drop_lines(lake.spark, drop_folder, name_glob), load_time or utc_now())


def ingest_csv_files(lake: Lake, files: DataFrame, load_time: dt.datetime, name: str = "tags.csv") -> None:
    """Load the records of whole CSV files called ``name`` into their bronze table.

    Invalid records are quarantined with their file's name and raw text. Files of other names and files that are not
    valid UTF-8 load nothing and are listed with the reason.
    """
    kind, schema = LANDING_SCHEMAS[name]
    state = file_state(name)
    staged_path = lake.scratch("csv_files_parsed")
    parse_csv_files(files.filter(state == "load"), schema).write.parquet(staged_path)
    parsed = lake.spark.read.parquet(staged_path)
    parsed.filter(~F.col("valid")).select("file_name", "record").write.mode("append").parquet(f"{lake.root}/_quarantine/csv_records")
    (files.select("file_name", state.alias("reason")).filter(F.col("reason") != "load")
     .write.mode("append").parquet(f"{lake.root}/_quarantine/csv_files"))
    load_to_bronze(lake, SPECS[kind], parsed.filter("valid").select(*[c for c, _ in schema]), load_time)


@utc_job
def csv_files_to_bronze(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load whole CSV files of tags, line breaks inside fields included, into bronze tags."""
    lake = Lake.fresh(spark, "csv_files_to_bronze")
    ingest_csv_files(lake, read_input(spark, folder, "landing_files"), load_time or utc_now())
    return lake.table(BRONZE_TAGS)
