"""Category encoding: text values replaced by integer codes and a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.identity import number_rows


def encode_categories(df: DataFrame, column: str, code_column: str) -> tuple[DataFrame, DataFrame]:
    """Replace a text column by integer codes; return the encoded frame and the dictionary.

    The dictionary holds each distinct non-null value once, in binary order, numbered from 0. A null
    value gets a null code.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    dictionary = number_rows(values, [F.col("value")], "code", start=0).select(
        F.col("code").cast("int").alias("code"), "value")
    encoded = df.join(dictionary.withColumnRenamed("value", column), column, "left").withColumnRenamed(
        "code", code_column)
    return encoded, dictionary
