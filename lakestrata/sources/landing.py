"""Landed CSV lines: choose a schema by file name, parse strictly, load or quarantine each line.

Input is one row per raw line (file name, 1-based line number, text). Every line is parsed on its
own with built-in string functions, so the work spreads over all executors however the files are
sized, and a file's header is recognised by its line number rather than by reading files in order.

Parsing rules: line 1 is a header; one trailing carriage return is dropped; an empty line yields
no row; fields split on commas outside double quotes, and a quoted field may hold commas and
doubled quotes standing for one quote; an empty field is null; integers are an optional sign and
digits, floats a decimal number, with no blanks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.functions.text import is_valid_utf8, utf8_text
from lakestrata.workspace import new_run_folder

# Schemas of the landing files, chosen by exact base name; columns bind by position.
LANDING_SCHEMAS = {
    "tags.csv": ("tags", [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp_event", "int")]),
    "ratings.csv": ("ratings", [("userId", "int"), ("movieId", "int"), ("rating", "float"),
                                ("timestamp_event", "int")]),
}
OUTPUT_COLUMNS = [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("rating", "float"),
                  ("timestamp_event", "int")]

# Possessive repeats never back up, so a field of any length is matched without deep recursion.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# In whole files, quotes inside an unquoted field are plain text.
_FILE_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
# Any field as it stands in a file, however malformed: text after the closing quote, or a quote that never closes.
_RAW_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+|\z)|(?!")[^,\n]*+)'
FILE_RECORD = f"{_RAW_FIELD}(?:,{_RAW_FIELD})*+(?:\\n|\\z)"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def split_fields(line: Column, field: str = _FIELD) -> Column:
    """The line's fields, unquoted, with empty fields as null; null when the line is malformed.

    Each field must match ``field`` throughout. A comma is put before the line, so that every field starts with one.
    """
    line = F.concat(F.lit(","), line)
    tokens = F.regexp_extract_all(line, F.lit(f",({field})"), 1)
    unquoted = F.transform(tokens, lambda t: F.when(
        t.startswith('"'), F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')).otherwise(t))
    as_null = F.transform(unquoted, lambda t: F.when(t != "", t))
    return F.when(line.rlike(f"^(?:,{field})++\\z"), as_null)


def _typed(field: Column, type_name: str) -> tuple[Column, Column]:
    """(value, ok): the field cast to its type and whether it is null or well-formed."""
    if type_name == "int":
        ok = field.isNull() | (field.rlike(INTEGER_TEXT) & field.try_cast("int").isNotNull())
        return field.try_cast("int"), ok
    if type_name == "float":
        ok = field.isNull() | (field.rlike(DECIMAL_TEXT) & field.try_cast("float").isNotNull())
        return field.try_cast("float"), ok
    return field, F.lit(True)


def file_kind(path: Column) -> Column:
    """The kind of a landed file by its exact base name, or null for a name with no schema."""
    name = base_name(path)
    kind = F.lit(None).cast("string")
    for file_name, (k, _) in LANDING_SCHEMAS.items():
        kind = F.when(name == file_name, F.lit(k)).otherwise(kind)
    return kind


def parse_landing_lines(lines: DataFrame, all_lines: bool = False) -> DataFrame:
    """One row per data line of every landed file: kind, valid, and the typed columns.

    Header lines and lines that are empty once a trailing carriage return is dropped yield no row,
    unless ``all_lines`` keeps them, marked by ``is_data``. Lines of files with no known schema are
    invalid, as are malformed lines; their typed columns are null.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    is_data = (F.col("line_no") > 1) & (F.col("_text") != "")
    data = lines.select("file_name", "line_no", "line", text.alias("_text"), file_kind(F.col("file_name")).alias("kind"))
    data = data.withColumn("is_data", is_data) if all_lines else data.filter(is_data)
    fields = data.withColumn("_f", split_fields(F.col("_text")))
    out_cols = {}
    valid_by_kind = F.lit(False)
    for file_name, (k, schema) in LANDING_SCHEMAS.items():
        is_kind = F.col("kind") == k
        ok = F.col("_f").isNotNull() & (F.size("_f") == len(schema))
        for i, (col_name, type_name) in enumerate(schema):
            value, good = _typed(F.get(F.col("_f"), i), type_name)
            ok = ok & good
            out_cols.setdefault(col_name, []).append((is_kind, value))
        valid_by_kind = F.when(is_kind, F.coalesce(ok, F.lit(False))).otherwise(valid_by_kind)
    valid = F.coalesce(valid_by_kind, F.lit(False))
    typed = fields.withColumn("valid", valid & F.col("is_data") if all_lines else valid)
    selected = [F.col("file_name"), F.col("line_no"), F.col("kind"), F.col("valid")]
    for col_name, type_name in OUTPUT_COLUMNS:
        value = F.lit(None).cast(type_name)
        for is_kind, v in out_cols.get(col_name, []):
            value = F.when(is_kind, v).otherwise(value)
        selected.append(F.when(F.col("valid"), value).cast(type_name).alias(col_name))
    extra = [F.col("is_data")] if all_lines else []
    return typed.select(*selected, F.col("line").alias("_raw"), *extra)


def file_state(name: str) -> Column:
    """What becomes of a landed file: ``load``, ``other name`` or ``invalid utf-8``."""
    return F.when(base_name(F.col("file_name")) != name, "other name").when(
        F.coalesce(is_valid_utf8(F.col("content")), F.lit(False)), "load").otherwise("invalid utf-8")


def parse_csv_files(files: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Every record of whole CSV files (``file_name``, ``content``): its raw text, ``valid`` and the typed columns.

    Quoted fields may hold line breaks. A leading byte order mark is dropped, empty records don't count and the first
    other record of a file is its header. The columns of invalid records are null.
    """
    text = F.regexp_replace(utf8_text(F.col("content")), "^\ufeff", "")
    records = F.transform(F.regexp_extract_all(text, F.lit(FILE_RECORD), 0), lambda r: F.regexp_replace(r, "\\r?\\n\\z", ""))
    filled = F.filter(records, lambda r: r != "")
    data = files.select("file_name", F.explode(F.slice(filled, F.lit(2), F.greatest(F.size(filled), F.lit(1)))).alias("record"))
    split = data.withColumn("_f", split_fields(F.col("record"), _FILE_FIELD))
    typed = [(name, *_typed(F.get("_f", F.lit(i)), kind)) for i, (name, kind) in enumerate(schema)]
    valid = F.col("_f").isNotNull() & (F.size("_f") == len(schema))
    for _, _, good in typed:
        valid = valid & good
    checked = split.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return checked.select("file_name", "record", "valid", *[F.when(F.col("valid"), value).alias(name) for name, value, _ in typed])


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: its kind, all lines, data lines, and how many parsed or were quarantined.

    One pass and one aggregation: every line is classified, then counted per file.
    """
    parsed = parse_landing_lines(lines, all_lines=True)
    per_file = parsed.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.when(F.col("is_data"), 1).otherwise(0)).alias("data_lines"),
        F.sum(F.when(F.col("valid"), 1).otherwise(0)).alias("valid_lines"))
    return per_file.select("file_name", "kind", F.col("lines").cast("bigint"),
                           F.col("data_lines").cast("bigint"), F.col("valid_lines").cast("bigint"),
                           (F.col("data_lines") - F.col("valid_lines")).cast("bigint").alias("invalid_lines"))


def read_drop_lines(spark, folder: str, name_glob: str = "*.csv") -> DataFrame:
    """Raw lines of the files dropped in ``folder``: file name, 1-based line number, text.

    Lines end at line feeds only, so a carriage return stays for the parser to drop. Files are
    split across tasks as usual: lines are numbered within each split, whose size is bounded, and
    each split's offset is the running count of lines in the file's earlier splits, taken over one
    row per split.
    """
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", name_glob).text(folder)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"),
                    F.monotonically_increasing_id().alias("_seq")))
    # Numbered once and written, the line numbers are fixed however tasks are retried.
    path = new_run_folder(spark, "drop_lines")
    within = Window.partitionBy("file_name", "_block").orderBy("_seq")
    text.withColumn("_local", F.row_number().over(within)).drop("_seq").write.parquet(path)
    numbered = spark.read.parquet(path)
    blocks = numbered.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_local")).cast("bigint").alias("line_no"), "line")
