"""Column profiles: statistics, ranges, quartiles, correlation, type narrowing and footprints.

Each profile is one aggregation over the whole frame, run by Spark as partial aggregates on the
executors and a final merge, followed by a reshape of its single result row into one row per
column. No data row leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# A decimal number after surrounding blanks are removed: sign, digits, fraction, exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _unpivot(row_frame: DataFrame, names: list[str], fields: list[str], key: str = "column_name") -> DataFrame:
    """Turn the single row ``{name}__{field}`` of an aggregate into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names]
    return row_frame.select(F.inline(F.array(*structs)))


def numeric_text(col: Column) -> Column:
    """The number a text holds, or null: blanks around it are ignored."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, count, mean, sample deviation, minimum and maximum, in one pass."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min_value"),
                 F.max(v).alias(f"{c}__max_value")]
    one = df.agg(*aggs)
    for c in columns:
        one = one.withColumn(f"{c}__rows", F.col("rows"))
    out = _unpivot(one, columns, ["rows", "count", "mean", "stddev", "min_value", "max_value"])
    return out.select("column_name", "rows", "count", "mean", "stddev", "min_value", "max_value")


def describe_mixed(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, text included: count, numeric mean and deviation, lexical or numeric extremes.

    For text columns the mean and deviation use only values that read as decimal numbers, and the
    minimum and maximum are the least and greatest text in binary order.
    """
    columns = columns or df.columns
    aggs = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            num = numeric_text(F.col(c))
            lo, hi = F.min(c), F.max(c)
        else:
            num = F.col(c).cast("double")
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(num).alias(f"{c}__mean"),
                 F.stddev_samp(num).alias(f"{c}__stddev"), lo.alias(f"{c}__min_value"),
                 hi.alias(f"{c}__max_value")]
    return _unpivot(df.agg(*aggs), columns, ["count", "mean", "stddev", "min_value", "max_value"])


def correlation(df: DataFrame, x: str, y: str, nulls: str = "skip") -> DataFrame:
    """Pearson correlation and sample covariance of two columns, never an error.

    ``nulls='skip'`` uses complete pairs only, as SQL does; ``nulls='zero'`` counts a null as 0 and
    uses every row. The correlation is null with fewer than two pairs or zero variance.
    """
    a, b = F.col(x).cast("double"), F.col(y).cast("double")
    if nulls == "zero":
        a, b = F.coalesce(a, F.lit(0.0)), F.coalesce(b, F.lit(0.0))
        pairs = df
    elif nulls == "skip":
        pairs = df.filter(a.isNotNull() & b.isNotNull())
    else:
        raise ValueError("nulls must be 'skip' or 'zero'")
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.covar_samp(a, b).alias("covar"),
                    F.stddev_samp(a).alias("sa"), F.stddev_samp(b).alias("sb"))
    corr = F.when(F.col("pairs") >= 2, F.try_divide(F.col("covar"), F.col("sa") * F.col("sb")))
    return agg.select(F.col("pairs").cast("bigint"), corr.alias("corr"),
                      F.when(F.col("pairs") >= 2, F.col("covar")).alias("covar"))


def quartiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 100_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each column, values that occur in it.

    ``percentile_approx`` keeps a bounded sketch per partition, merged at the end; its rank error
    is at most ``n / accuracy``.
    """
    columns = columns or df.columns
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    out = _unpivot(df.agg(*aggs), columns, ["n", "q"])
    return out.select("column_name", F.col("n").cast("bigint"), F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def frame_profile(df: DataFrame) -> DataFrame:
    """Per column in order: position, name, type, row count, non-null count and streaming flag."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in names]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col("rows").alias("rows"), F.col(f"`{c}__non_null`").alias("non_null"))
               for i, c in enumerate(names, start=1)]
    return one.select(F.inline(F.array(*structs))).withColumn("is_streaming", F.lit(df.isStreaming))


# type narrowing ----------------------------------------------------------------------------

_INT_CLASSES = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647)]
_FLOAT_CLASSES = [("half", -65504.0, 65504.0), ("float", -3.4028235e38, 3.4028235e38)]
TYPE_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}


def _int_class(lo: Column, hi: Column) -> Column:
    out = F.lit("bigint")
    for name, a, b in reversed(_INT_CLASSES):
        out = F.when((lo > F.lit(a)) & (hi < F.lit(b)), F.lit(name)).otherwise(out)
    return out


def _float_class(lo: Column, hi: Column) -> Column:
    out = F.lit("double")
    for name, a, b in reversed(_FLOAT_CLASSES):
        # Spark has no half float: that class is cast no lower than float.
        target = "float" if name == "half" else name
        out = F.when((lo > F.lit(a)) & (hi < F.lit(b)), F.lit(target)).otherwise(out)
    return out


def narrowing_plan(df: DataFrame) -> DataFrame:
    """Per numeric column: from_type, to_type, min_value, max_value, from one pass of minima and maxima.

    Bounds are strict at both ends, so a column holding 127 becomes smallint. An all-null column
    keeps its type; other column types are not narrowed.
    """
    numeric = [c for c in df.columns if isinstance(df.schema[c].dataType, INTEGER_TYPES + FLOAT_TYPES)]
    aggs = []
    for c in numeric:
        aggs += [F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi")]
    one = df.agg(*aggs)
    structs = []
    for c in numeric:
        dtype = df.schema[c].dataType
        lo, hi = F.col(f"`{c}__lo`"), F.col(f"`{c}__hi`")
        chosen = _int_class(lo, hi) if isinstance(dtype, INTEGER_TYPES) else _float_class(lo, hi)
        to_type = F.when(lo.isNull(), F.lit(dtype.simpleString())).otherwise(chosen)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(dtype.simpleString()).alias("from_type"),
                                to_type.alias("to_type"), lo.alias("min_value"), hi.alias("max_value")))
    return one.select(F.inline(F.array(*structs)))


def apply_narrowing(df: DataFrame, plan_rows: list) -> DataFrame:
    """Cast each planned column to its chosen type; ``plan_rows`` is the collected plan (one row per column)."""
    target = {r["column_name"]: r["to_type"] for r in plan_rows}
    return df.select(*[F.col(c).cast(target[c]).alias(c) if c in target else F.col(c) for c in df.columns])


def logical_bytes(df: DataFrame, types: dict[str, str]) -> Column:
    """Row count times the width of each column's type; text columns add their UTF-8 lengths."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        t = types.get(c, df.schema[c].dataType.simpleString())
        if t in TYPE_WIDTH:
            total = total + F.count(F.lit(1)) * F.lit(TYPE_WIDTH[t])
        else:
            total = total + F.coalesce(F.sum(F.octet_length(F.col(c).cast("string"))), F.lit(0))
    return total


def footprint(df: DataFrame, narrowed_types: dict[str, str]) -> DataFrame:
    """Logical bytes before and after narrowing and the percent saved, in one pass."""
    before_types = {c: df.schema[c].dataType.simpleString() for c in df.columns}
    agg = df.agg(logical_bytes(df, before_types).alias("bytes_before"),
                 logical_bytes(df, {**before_types, **narrowed_types}).alias("bytes_after"))
    saved = F.when(F.col("bytes_before") != 0,
                   F.lit(100.0) * (F.col("bytes_before") - F.col("bytes_after")) / F.col("bytes_before"))
    return agg.select(F.col("bytes_before").cast("bigint"), F.col("bytes_after").cast("bigint"),
                      saved.alias("percent_saved"))


def rule_counts(df: DataFrame, rules: list[tuple[str, Column]], total: bool = True) -> DataFrame:
    """Rows breaking each named rule, in one pass: rule, violations and, optionally, rows."""
    aggs = [F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast("bigint").alias(f"r{i}")
            for i, (_, cond) in enumerate(rules)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    structs = [F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("violations"))
               for i, (name, _) in enumerate(rules)]
    out = one.select(F.inline(F.array(*structs)), F.col("rows").cast("bigint"))
    return out if total else out.drop("rows")


def repeated_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows beyond the first copy of each identical row, nulls equal to nulls, as one count."""
    columns = columns or df.columns
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated")))
