"""Repeatable random draws that do not depend on partitioning or task retries.

A draw is a pure function of a seed, a column name and a row id: the first 8 hex digits of the
MD5 of ``"{seed}:{column}:{id}"`` read as an unsigned number and divided by 2**32, giving a
value in [0, 1). ``rand(seed)`` would change with the partitioning; this does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """The repeatable draw u in [0, 1) for one row."""
    text = F.concat(F.lit(f"{seed}:{column}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def random_between(low: Column, high: Column, u: Column) -> Column:
    """A uniform integer from ``low`` to ``high``, both included; null in gives null out."""
    return F.floor(u * (high - low + F.lit(1)) + low).cast("bigint")


def random_pick(choices: Column, n: Column, u: Column) -> Column:
    """A uniform choice among the first ``n`` elements of an array, counting from 0."""
    return F.get(choices, F.floor(u * n).cast("int"))
