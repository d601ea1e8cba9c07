"""Profiling jobs over landed ratings and tags: statistics, quality rules, narrowing, encodings.

The SQL constants state the same results in plain SQL over tables named after the datasets; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.operators import profile
from lakestrata.operators.categories import encode_categories as encode
from lakestrata.sources.files import read_input
from lakestrata.workspace import new_run_folder, utc_job

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp_event"]
TAG_COLUMNS = ["userId", "movieId", "tag", "timestamp_event"]
# The half-star scale of valid ratings.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


@utc_job
def ratings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every ratings column, in one pass."""
    return profile.describe_numeric(read_input(spark, folder, "movie_ratings"), RATING_COLUMNS)


RATINGS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM movie_ratings) AS rows, count({c}) AS count,
       avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev,
       min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM movie_ratings"""
    for c in RATING_COLUMNS)


@utc_job
def tags_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the tags, text included: numeric mean and deviation where tags are numbers."""
    return profile.describe_mixed(read_input(spark, folder, "movie_tags"), TAG_COLUMNS)


TAGS_PROFILE_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value
       FROM movie_tags""" for c in ["userId", "movieId"]]
    + ["""SELECT 'tag', count(tag), avg(n), stddev_samp(n), min(tag), max(tag) FROM (
         SELECT tag, CASE WHEN regexp_full_match(regexp_replace(tag, '^\\s+|\\s+$', '', 'g'),
                                                 '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(regexp_replace(tag, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS n
         FROM movie_tags)"""]
    + ["""SELECT 'timestamp_event', count(timestamp_event), avg(timestamp_event::DOUBLE),
       stddev_samp(timestamp_event::DOUBLE), min(timestamp_event)::VARCHAR, max(timestamp_event)::VARCHAR
       FROM movie_tags"""])


@utc_job
def rating_time_correlation(spark: SparkSession, folder: str, nulls: str = "skip") -> DataFrame:
    """Pearson correlation and sample covariance of rating with event time over complete pairs."""
    return profile.correlation(read_input(spark, folder, "movie_ratings"), "rating", "timestamp_event", nulls)


RATING_TIME_CORRELATION_SQL = """
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(rating::DOUBLE) > 0 AND stddev_samp(timestamp_event::DOUBLE) > 0
            THEN covar_samp(rating::DOUBLE, timestamp_event::DOUBLE)
                 / (stddev_samp(rating::DOUBLE) * stddev_samp(timestamp_event::DOUBLE)) END AS corr,
       CASE WHEN count(*) >= 2 THEN covar_samp(rating::DOUBLE, timestamp_event::DOUBLE) END AS covar
FROM movie_ratings WHERE rating IS NOT NULL AND timestamp_event IS NOT NULL
"""


@utc_job
def rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each ratings column, as a column summary shows them."""
    return profile.quartiles(read_input(spark, folder, "movie_ratings"), RATING_COLUMNS)


@utc_job
def frame_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each tags column's position, type, row count and non-null count, computed in one pass."""
    return profile.frame_profile(read_input(spark, folder, "movie_tags").select(*TAG_COLUMNS))


FRAME_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null, false AS is_streaming FROM movie_tags"
    for i, (c, t) in enumerate(zip(TAG_COLUMNS, ["int", "int", "string", "int"]), start=1))


@utc_job
def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest type holding each ratings column's range; the cast table is written as well."""
    ratings = read_input(spark, folder, "movie_ratings")
    plan = profile.narrowing_plan(ratings)
    plan_rows = plan.collect()  # one row per column
    narrowed = profile.apply_narrowing(ratings, plan_rows)
    narrowed.write.parquet(f"{new_run_folder(spark, 'narrow_types')}/ratings_narrowed")
    return spark.createDataFrame(
        [tuple(r) for r in plan_rows],
        "column_name string, from_type string, to_type string, min_value double, max_value double")


def _narrowing_case(c: str, is_float: bool) -> str:
    if is_float:
        return (f"CASE WHEN min({c}) IS NULL THEN 'float' WHEN min({c}) > -65504 AND max({c}) < 65504 THEN 'float' "
                f"WHEN min({c}) > -3.4028235e38 AND max({c}) < 3.4028235e38 THEN 'float' ELSE 'double' END")
    return (f"CASE WHEN min({c}) IS NULL THEN 'int' WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint' "
            f"WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint' "
            f"WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END")


NARROW_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'float' if c == 'rating' else 'int'}' AS from_type, "
    f"{_narrowing_case(c, c == 'rating')} AS to_type, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value "
    f"FROM movie_ratings" for c in RATING_COLUMNS)


@utc_job
def footprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logical bytes of the ratings before and after narrowing, and the percent saved."""
    ratings = read_input(spark, folder, "movie_ratings")
    chosen = {r["column_name"]: r["to_type"] for r in profile.narrowing_plan(ratings).collect()}
    return profile.footprint(ratings, chosen)


FOOTPRINT_REPORT_SQL = f"""
WITH t AS (SELECT {", ".join(f"{_narrowing_case(c, c == 'rating')} AS {c}_t" for c in RATING_COLUMNS)},
                  count(*) AS n FROM movie_ratings),
w AS (SELECT n, 16 * n AS before,
             {" + ".join(f"n * CASE {c}_t WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4 "
                         f"WHEN 'bigint' THEN 8 WHEN 'float' THEN 4 ELSE 8 END" for c in RATING_COLUMNS)} AS after
      FROM t)
SELECT before::BIGINT AS bytes_before, after::BIGINT AS bytes_after,
       CASE WHEN before <> 0 THEN 100.0 * (before - after) / before END AS percent_saved FROM w
"""


def ratings_quality_rules() -> list:
    scale = F.col("rating").isin(RATING_SCALE)
    return [
        ("user_null", F.col("userId").isNull()),
        ("movie_null", F.col("movieId").isNull()),
        ("rating_null", F.col("rating").isNull()),
        ("rating_off_scale", F.col("rating").isNotNull() & ~scale),
        ("time_null", F.col("timestamp_event").isNull()),
        ("time_not_positive", F.col("timestamp_event") <= 0),
    ]


@utc_job
def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of landed ratings breaking each quality rule; a row may break several."""
    ratings = read_input(spark, folder, "movie_ratings").select(*RATING_COLUMNS)
    # Identical rows are grouped once with their count (combined map-side); every rule is a function
    # of a row's values, so all counts come from the grouped rows in one scan and one shuffle.
    grouped = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rules = ratings_quality_rules()
    aggs = [F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_n")).otherwise(0)).alias(f"r{i}")
            for i, (_, cond) in enumerate(rules)]
    one = grouped.agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated"), *aggs)
    named = [(name, F.col(f"r{i}")) for i, (name, _) in enumerate(rules)] + [("repeated_row", F.col("repeated"))]
    structs = [F.struct(F.lit(name).alias("rule"), F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"))
               for name, v in named]
    return one.select(F.inline(F.array(*structs)), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


RATINGS_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM movie_ratings), n AS (SELECT count(*) AS rows FROM r)
SELECT 'user_null' AS rule, count(*) FILTER (WHERE userId IS NULL) AS violations, (SELECT rows FROM n) AS rows FROM r
UNION ALL SELECT 'movie_null', count(*) FILTER (WHERE movieId IS NULL), (SELECT rows FROM n) FROM r
UNION ALL SELECT 'rating_null', count(*) FILTER (WHERE rating IS NULL), (SELECT rows FROM n) FROM r
UNION ALL SELECT 'rating_off_scale', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN
    (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), (SELECT rows FROM n) FROM r
UNION ALL SELECT 'time_null', count(*) FILTER (WHERE timestamp_event IS NULL), (SELECT rows FROM n) FROM r
UNION ALL SELECT 'time_not_positive', count(*) FILTER (WHERE timestamp_event <= 0), (SELECT rows FROM n) FROM r
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0)::BIGINT, (SELECT rows FROM n) FROM (
    SELECT count(*) AS c FROM r GROUP BY userId, movieId, rating, timestamp_event)
"""


@utc_job
def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Tags replaced by integer codes; the code-to-tag dictionary is written beside the result."""
    tags = read_input(spark, folder, "movie_tags")
    out = new_run_folder(spark, "encode_categories")
    encoded, dictionary = encode(tags, "tag", "tag_code")
    dictionary.write.parquet(f"{out}/tag_dictionary")
    return encoded.select("userId", "movieId", "tag_code", "timestamp_event")


ENCODE_CATEGORIES_SQL = """
WITH d AS (SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS code
           FROM (SELECT DISTINCT tag FROM movie_tags WHERE tag IS NOT NULL))
SELECT t.userId, t.movieId, d.code AS tag_code, t.timestamp_event
FROM movie_tags t LEFT JOIN d ON t.tag = d.tag
"""


@utc_job
def preview_limit(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the tags, as a notebook preview shows them."""
    return read_input(spark, folder, "movie_tags").select(*TAG_COLUMNS).limit(n)


@utc_job
def first_tags_by_user(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The first ``k`` tag rows by user, then time, movie and tag, nulls first, numbered from 1.

    Spark plans the ordered limit as a top-k per partition and a final merge of ``k`` rows each.
    """
    order = [F.col(c).asc_nulls_first() for c in TAG_COLUMNS[:1] + ["timestamp_event", "movieId", "tag"]]
    top = read_input(spark, folder, "movie_tags").select(*TAG_COLUMNS).orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit already gathered.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *TAG_COLUMNS)


FIRST_TAGS_BY_USER_SQL = """
SELECT (row_number() OVER (ORDER BY userId NULLS FIRST, timestamp_event NULLS FIRST, movieId NULLS FIRST,
                                    tag NULLS FIRST))::INTEGER AS position, userId, movieId, tag, timestamp_event
FROM movie_tags
ORDER BY userId NULLS FIRST, timestamp_event NULLS FIRST, movieId NULLS FIRST, tag NULLS FIRST
LIMIT 15
"""
