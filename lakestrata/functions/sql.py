"""SQL functions for the warehouse's generators, registered in the session as SQL (not Python).

``random_between(low, high, u)`` is a uniform integer from low to high, both included, for a draw u
in [0, 1); ``random_pick(choices, n, u)`` picks among the first n elements of an array, from 0.
Both run inside Spark's generated code, like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION random_between(low INT, high INT, u DOUBLE) RETURNS INT "
    "RETURN CAST(floor(u * (high - low + 1) + low) AS INT)",
    "CREATE OR REPLACE TEMPORARY FUNCTION random_pick(choices ARRAY<STRING>, n INT, u DOUBLE) RETURNS STRING "
    "RETURN get(choices, CAST(floor(u * n) AS INT))",
]


def register_sql_functions(spark: SparkSession) -> None:
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
