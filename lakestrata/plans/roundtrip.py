"""Round trips through files: ratings as CSV and Parquet, tags with awkward text as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.sources.csv import cast_like, read_csv_inferred, read_csv_typed, same_multiset, write_csv
from lakestrata.sources.files import file_backed_view, read_input
from lakestrata.workspace import new_run_folder, utc_job

TAG_COLUMNS = [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp_event", "int")]


def folder_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file under ``path`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(out)


@utc_job
def csv_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write ratings as headed CSV and as Parquet with mode ignore, twice; read both back and via views."""
    ratings = read_input(spark, folder, "movie_ratings")
    root = new_run_folder(spark, "csv_parquet_roundtrip")
    rows, written = [], ratings.count()
    for fmt in ("csv", "parquet"):
        path = f"{root}/ratings_{fmt}"
        writer = (lambda mode, p=path: ratings.write.mode(mode).option("header", "true").csv(p)) if fmt == "csv" \
            else (lambda mode, p=path: ratings.write.mode(mode).parquet(p))
        writer("ignore")
        before = folder_state(spark, path)
        writer("ignore")
        changed = folder_state(spark, path) != before
        back = read_csv_inferred(spark, path) if fmt == "csv" else spark.read.parquet(path)
        same = same_multiset(cast_like(back, ratings), ratings)
        name = f"ratings_{fmt}_{root.rsplit('-', 1)[-1]}"
        view = file_backed_view(spark, name, path, fmt, {"header": "true"} if fmt == "csv" else None, back.schema)
        # Equal multisets have equally many rows, so only a copy that differs is counted by itself.
        rows.append((fmt, written if same else back.count(), same, view.count(), changed))
        spark.catalog.dropTempView(name)
    return spark.createDataFrame(rows, "format string, rows bigint, same_rows boolean, view_rows bigint, "
                                       "second_write_changed boolean")


@utc_job
def tags_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write tags with awkward text as headed CSV and read them back with the declared schema."""
    tags = read_input(spark, folder, "movie_tags").select(*[c for c, _ in TAG_COLUMNS])
    path = f"{new_run_folder(spark, 'tags_csv_roundtrip')}/tags_csv"
    write_csv(tags, path)
    return read_csv_typed(spark, path, TAG_COLUMNS)


TAGS_CSV_ROUNDTRIP_SQL = "SELECT userId, movieId, tag, timestamp_event FROM movie_tags"
