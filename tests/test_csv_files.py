"""Whole CSV files against a parser that reads one character at a time."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from conftest import sf
from lakestrata.plans.landing import csv_files_to_bronze
from lakestrata.sources.landing import parse_csv_files

SCHEMA = [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp_event", "int")]


def records(text: str):
    """Each record's fields and whether its quotes are sound."""
    i, fields, good, start = 0, [], True, 0
    while True:
        if text[i:i + 1] == '"':
            i, value = i + 1, ""
            while i < len(text) and (text[i] != '"' or text[i + 1:i + 2] == '"'):
                value, i = value + text[i], i + (2 if text[i] == '"' else 1)
            good &= i < len(text)
            i += 1
        else:
            value = ""
        after = re.compile(r"[^,\n]*").match(text, i)
        rest, i = after[0], after.end()
        if text[i:i + 1] == "\n":
            rest = rest.removesuffix("\r")
        good &= not (rest and text[after.start() - 1:after.start()] == '"' and after.start() > start)
        fields, start = fields + [value + rest], i + 1
        if text[i:i + 1] != ",":
            if fields != [""] or not good:
                yield fields, good
            if i >= len(text):
                return
            fields, good = [], True
        i += 1


def tags_of(content: bytes) -> list[tuple]:
    out = []
    for fields, good in list(records(content.decode().removeprefix("\ufeff")))[1:]:
        numbers = [f for i, f in enumerate(fields) if i != 2 and f]
        if good and len(fields) == 4 and all(re.fullmatch("[+-]?[0-9]+", n) and -2**31 <= int(n) < 2**31 for n in numbers):
            out.append(tuple((f or None) if i == 2 else int(f) if f else None for i, f in enumerate(fields)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_load_every_valid_record(spark, folder):
    want: Counter = Counter()
    for r in spark.read.parquet(f"{sf(folder)}/landing_files.parquet").collect():
        try:
            want.update(tags_of(bytes(r.content)) if r.file_name.split("/")[-1] == "tags.csv" else [])
        except UnicodeDecodeError:
            pass
    got = Counter((r.userId, r.movieId, r.tag, r.timestamp_event) for r in csv_files_to_bronze(spark, sf(folder)).collect())
    assert got == want and want


def test_awkward_records(spark):
    # Made-up file: each record is odd in its own way.
    text = ('\ufeff\r\nu,m,t,ts\r\n1,2,"a\n\n3,4,b,5\r\n",6\r\n\n7,8,in"ner ""x,9\n1,2,"x" y,3\n1,2,3\n,,"",\n1,2.0,a,3\n'
            + '1,2,"' + "long " * 50_000 + '",3\n5,6,"never closed\n7,8,c,9\n')
    files = spark.createDataFrame([("f/tags.csv", bytearray(text.encode())), ("g/tags.csv", bytearray())], "file_name string, content binary")
    rows = parse_csv_files(files, SCHEMA).collect()
    assert [tuple(r)[3:] for r in rows if r.valid] == [
        (1, 2, "a\n\n3,4,b,5\r\n", 6), (7, 8, 'in"ner ""x', 9), (None, None, None, None), (1, 2, "long " * 50_000, 3)]
    assert len(rows) == 8 and rows[2].record == '1,2,"x" y,3'
