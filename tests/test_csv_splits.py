"""One CSV file read by many tasks gives the same rows as one task, wherever the splits fall."""

from __future__ import annotations

import csv
import io
import random

import pytest
from conftest import rows_of

from lakestrata.sources.csv import read_csv_typed
from lakestrata.workspace import session_conf

COLUMNS = [("id", "int"), ("text", "string"), ("n", "int")]


def _file(path, rows, header=("id", "text", "n"), end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([header, *rows])
    path.write_bytes(out.getvalue().encode())


@pytest.mark.parametrize("bytes_per_split", [61, 1000, 10**9])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_rows_do_not_depend_on_splits(spark, tmp_path, bytes_per_split, end):
    # Made-up texts: line breaks, quotes and commas in fields, and one field longer than several splits.
    rng = random.Random(bytes_per_split)
    texts = ["a", "line\nbreak", '"', '""\n"', "x,y", "é\n\n", "\n", " b ", 'say "no"\n, twice', "z\n" * 40]
    rows = [(i, rng.choice(texts), rng.randrange(9)) for i in range(200)]
    _file(tmp_path / "a.csv", rows[:150], ("id", "a header\nwith a break that is longer than a short split is, by a good deal", "n"), end)
    _file(tmp_path / "b.csv", rows[150:], end=end)
    (tmp_path / "empty.csv").write_text("")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_split), "spark.sql.files.openCostInBytes": "0"}):
        got = read_csv_typed(spark, str(tmp_path), COLUMNS)
        tasks = got.rdd.getNumPartitions()
        assert rows_of(got) == rows_of(spark.createDataFrame(rows, "id int, text string, n int"))
    assert bytes_per_split > 1000 or tasks > 8


def test_blank_lines_and_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n\nid,text,n\n\n1,,2\n\n2,"",\n')
    assert rows_of(read_csv_typed(spark, str(tmp_path), COLUMNS)) == rows_of(spark.createDataFrame([(1, None, 2), (2, "", None)], "id int, text string, n int"))
    (tmp_path / "a.csv").write_text("")
    assert read_csv_typed(spark, str(tmp_path), COLUMNS).count() == 0
