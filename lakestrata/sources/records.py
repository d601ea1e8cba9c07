"""Splitting one large CSV file over many tasks although its quoted fields may hold line breaks.

Whether a line break ends a record depends on the quotes before it: inside a quoted field their number is odd. A first pass
counts the quotes of each split of each file, which tells for every split whether it begins inside a field. A second pass then
joins the lines of each split to records independently of the others. Only records that cross from one split into the next
are shuffled, at most two pieces for each split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.workspace import new_run_folder, session_conf

# What a row of the second pass is: a whole record, the further part of one that began in an earlier split, or the
# beginning of one that its split doesn't finish.
WHOLE, FURTHER, BEGINNING = 0, 1, 2
PIECES = "split long, part int, header boolean, record binary"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as raw text in the column ``record``, without headers and empty lines.

    Fields are quoted with double quotes, and a quote inside a field is doubled. A quote that never closes takes the rest of
    its file into one record. Both passes run right away, over the same splits, and leave the records in the shared folder.
    """
    # Without a fixed number Spark would cut files by the cores it has at the time, and the passes could differ.
    tasks = spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism)
    with session_conf(spark, {"spark.sql.files.minPartitionNum": tasks}):
        return _read_records(spark, path)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        file.alias("file"), start.alias("start"), F.xxhash64(file, start).alias("split"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start", "split").agg(F.sum(quotes).alias("quotes")).withColumn(
        "inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    # A row for each split, not for each line.
    known = [(r.file, r.start, r.split, r.inside) for r in splits.select("file", "start", "split", "inside").collect()]
    if len({k[2] for k in known}) < len(known):
        raise RuntimeError("two splits share a hash; rename one of the files")
    joined_path = new_run_folder(spark, "csv_records")
    lines.select("split", (F.col("start") == 0).alias("first"), F.col("line").cast("binary").alias("line")).mapInArrow(
        _join_lines(frozenset(k[2] for k in known if k[3])), PIECES).write.parquet(joined_path)
    pieces = spark.read.schema(PIECES).parquet(joined_path)
    records = pieces.where((F.col("part") == WHOLE) & ~F.col("header")).select(F.col("record").cast("string").alias("record"))
    if any(k[3] for k in known) or not pieces.where(F.col("part") != WHOLE).isEmpty():
        places = spark.createDataFrame([k[:3] for k in known], "file string, start long, split long")
        order = Window.partitionBy("file").orderBy("start", "part")
        parts = pieces.where(F.col("part") != WHOLE).join(places, "split").withColumn(
            "nth", F.sum((F.col("part") == BEGINNING).cast("int")).over(order))
        crossing = parts.groupBy("file", "nth").agg(
            F.bool_or("header").alias("header"), F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("parts"))
        text = F.array_join(F.transform("parts", lambda p: p.record.cast("string")), "\n")
        records = records.unionByName(crossing.where(~F.col("header")).select(text.alias("record")))
    return records.select(F.regexp_replace("record", "\r\\z", "").alias("record")).where(F.col("record") != "")


def _join_lines(inside_at: frozenset[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that joins the lines of a task's splits to records; ``inside_at`` are the splits that begin in a field."""

    def rows(split, part: int, header: bool, records) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays([pa.array([split] * n, pa.int64()), pa.array([part] * n, pa.int32()),
                                           pa.array([header] * n, pa.bool_()), pa.array(records, pa.binary())], ["split", "part", "header", "record"])

    def run(batches):
        split, inside, further, header, held = None, 0, False, False, []
        for batch in batches:
            ids = batch.column("split").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if ids[start] != split:
                    if held:
                        yield rows(split, FURTHER if further else BEGINNING, header, [b"\n".join(held)])
                    split, held = int(ids[start]), []
                    inside = int(split in inside_at)
                    further, header = bool(inside), batch.column("first")[start].as_py()
                lines = batch.column("line").slice(start, end - start)
                after = (inside + np.cumsum(pc.count_substring(lines, b'"').to_numpy())) % 2
                before = np.concatenate([[inside], after[:-1]])
                inside = int(after[-1])
                alone = (before == 0) & (after == 0)
                kept = alone.copy()
                if header and not held:  # the first line that isn't empty begins the header
                    filled = np.flatnonzero(~pc.is_in(lines, pa.array([b"", b"\r"], pa.binary())).to_numpy(zero_copy_only=False))
                    if len(filled) and alone[filled[0]]:
                        header = False
                        kept[filled[0]] = False
                yield rows(split, WHOLE, False, lines.filter(pa.array(kept)))
                joined, broken = [], np.flatnonzero(~alone)
                for line, open_after in zip(lines.take(pa.array(broken)).to_pylist(), after[broken].tolist()):
                    held.append(line)
                    if open_after:
                        continue
                    if further or header:
                        yield rows(split, FURTHER if further else WHOLE, header, [b"\n".join(held)])
                    else:
                        joined.append(b"\n".join(held))
                    held, further, header = [], False, False
                if joined:
                    yield rows(split, WHOLE, False, joined)
        if held:
            yield rows(split, FURTHER if further else BEGINNING, header, [b"\n".join(held)])

    return run
