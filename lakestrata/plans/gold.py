"""Gold jobs and movie reports: aggregates over silver tags and ratings.

Every report aggregates before it joins, so joins meet one row per key on each side, and every
ranking keeps only its top rows per group before the shuffle (Spark's window group limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.lake.catalog import Lake
from lakestrata.plans.silver import (
    RATING_SCALE,
    SILVER_RATINGS_SQL,
    SILVER_TAGS_SQL,
    silver_ratings,
    silver_tags,
    write_layer_table,
)
from lakestrata.sources.files import read_input
from lakestrata.workspace import utc_job


def movie_stats(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per movie: current-rating count and mean, tag rows and distinct tagging users."""
    r = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_count"),
                                       F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    t = tags.groupBy("movieId").agg(F.count(F.lit(1)).alias("tag_count"),
                                    F.countDistinct("userId").alias("tagging_users"))
    joined = r.join(t, "movieId", "full_outer")
    return joined.select("movieId", F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count"),
                         "mean_rating", F.coalesce("tag_count", F.lit(0)).cast("bigint").alias("tag_count"),
                         F.coalesce("tagging_users", F.lit(0)).cast("bigint").alias("tagging_users"))


@utc_job
def gold_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, the number and mean of current ratings and the number of tags; written to gold."""
    stats = movie_stats(silver_ratings(spark, folder), silver_tags(spark, folder))
    return write_layer_table(Lake.fresh(spark, "gold_movie_stats"), "gold", "movie_stats", stats)


GOLD_MOVIE_STATS_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), t AS ({SILVER_TAGS_SQL}),
ra AS (SELECT movieId, count(*) AS rating_count, avg(rating::DOUBLE) AS mean_rating FROM r GROUP BY movieId),
ta AS (SELECT movieId, count(*) AS tag_count, count(DISTINCT userId) AS tagging_users FROM t GROUP BY movieId)
SELECT coalesce(ra.movieId, ta.movieId) AS movieId, coalesce(rating_count, 0) AS rating_count, mean_rating,
       coalesce(tag_count, 0) AS tag_count, coalesce(tagging_users, 0) AS tagging_users
FROM ra FULL OUTER JOIN ta ON ra.movieId = ta.movieId
"""


@utc_job
def tag_rating_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-cased tag: how many tagged (user, movie) pairs have a current rating, and its mean."""
    pairs = silver_tags(spark, folder).select("userId", "movieId", F.lower("tag").alias("tag_norm")).distinct()
    rated = pairs.join(silver_ratings(spark, folder).select("userId", "movieId", "rating"), ["userId", "movieId"])
    return rated.groupBy("tag_norm").agg(F.count(F.lit(1)).alias("pairs"),
                                         F.avg(F.col("rating").cast("double")).alias("mean_rating"))


TAG_RATING_JOIN_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), t AS ({SILVER_TAGS_SQL}),
p AS (SELECT DISTINCT userId, movieId, lower(tag) AS tag_norm FROM t)
SELECT p.tag_norm, count(*) AS pairs, avg(r.rating::DOUBLE) AS mean_rating
FROM p JOIN r ON p.userId = r.userId AND p.movieId = r.movieId
GROUP BY p.tag_norm
"""


@utc_job
def movie_tag_cloud(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` tags most users gave each movie, ties by tag in binary order."""
    per_tag = (silver_tags(spark, folder).select("movieId", "userId", F.lower("tag").alias("tag_norm"))
               .groupBy("movieId", "tag_norm").agg(F.countDistinct("userId").alias("users")))
    w = Window.partitionBy("movieId").orderBy(F.desc("users"), F.asc("tag_norm"))
    ranked = per_tag.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("movieId", F.col("rank").cast("int"), "tag_norm", "users")


MOVIE_TAG_CLOUD_SQL = f"""
WITH t AS ({SILVER_TAGS_SQL}),
u AS (SELECT movieId, lower(tag) AS tag_norm, count(DISTINCT userId) AS users FROM t GROUP BY movieId, lower(tag)),
r AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY users DESC, tag_norm ASC) AS rank FROM u)
SELECT movieId, rank::INTEGER AS rank, tag_norm, users FROM r WHERE rank <= 5
"""


def user_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    r = ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("rated_movies"),
                                      F.avg(F.col("rating").cast("double")).alias("mean_rating"),
                                      F.min("event_time").alias("r_first"), F.max("event_time").alias("r_last"))
    t = tags.groupBy("userId").agg(F.count(F.lit(1)).alias("tags"), F.min("event_time").alias("t_first"),
                                   F.max("event_time").alias("t_last"))
    j = r.join(t, "userId", "full_outer")
    return j.select("userId", F.coalesce("rated_movies", F.lit(0)).cast("bigint").alias("rated_movies"),
                    "mean_rating", F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"),
                    F.least("r_first", "t_first").alias("first_event"),
                    F.greatest("r_last", "t_last").alias("last_event"))


@utc_job
def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: movies rated, mean rating, tags given and the span of activity."""
    return user_activity(silver_ratings(spark, folder), silver_tags(spark, folder))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), t AS ({SILVER_TAGS_SQL}),
ra AS (SELECT userId, count(*) AS rated_movies, avg(rating::DOUBLE) AS mean_rating,
              min(event_time) AS f, max(event_time) AS l FROM r GROUP BY userId),
ta AS (SELECT userId, count(*) AS tags, min(event_time) AS f, max(event_time) AS l FROM t GROUP BY userId)
SELECT coalesce(ra.userId, ta.userId) AS userId, coalesce(rated_movies, 0) AS rated_movies, mean_rating,
       coalesce(tags, 0) AS tags, least(ra.f, ta.f) AS first_event, greatest(ra.l, ta.l) AS last_event
FROM ra FULL OUTER JOIN ta ON ra.userId = ta.userId
"""


def rating_events(ratings: DataFrame) -> DataFrame:
    """Rating events: a movie, a rating on the scale and a positive time; identical rows once."""
    valid = (F.col("movieId").isNotNull() & F.col("rating").isin(RATING_SCALE)
             & F.col("timestamp_event").isNotNull() & (F.col("timestamp_event") > 0))
    return (ratings.select("userId", "movieId", "rating", "timestamp_event").filter(valid).distinct()
            .withColumn("event_time", F.timestamp_seconds(F.col("timestamp_event").cast("bigint"))))


RATING_EVENTS_SQL = """
SELECT DISTINCT userId, movieId, rating, timestamp_event FROM movie_ratings
WHERE movieId IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND timestamp_event IS NOT NULL AND timestamp_event > 0
"""


@utc_job
def movie_monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events per movie per calendar month, with the month's mean rating."""
    events = rating_events(read_input(spark, folder, "movie_ratings"))
    month = F.trunc(F.to_date("event_time"), "month").alias("month")
    return (events.groupBy("movieId", month)
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")))


MOVIE_MONTHLY_RATINGS_SQL = f"""
SELECT movieId, date_trunc('month', to_timestamp(timestamp_event))::DATE AS month, count(*) AS ratings,
       avg(rating::DOUBLE) AS mean_rating
FROM ({RATING_EVENTS_SQL}) GROUP BY 1, 2
"""


@utc_job
def top_movies_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies of each year, ties by movieId."""
    events = rating_events(read_input(spark, folder, "movie_ratings"))
    counts = events.groupBy(F.year("event_time").alias("year"), "movieId").agg(F.count(F.lit(1)).alias("ratings"))
    w = Window.partitionBy("year").orderBy(F.desc("ratings"), F.asc("movieId"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "movieId", "ratings")


TOP_MOVIES_BY_YEAR_SQL = f"""
WITH c AS (SELECT year(to_timestamp(timestamp_event))::INTEGER AS year, movieId, count(*) AS ratings
           FROM ({RATING_EVENTS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY ratings DESC, movieId ASC) AS rank FROM c)
SELECT year, rank::INTEGER AS rank, movieId, ratings FROM r WHERE rank <= 10
"""


@utc_job
def rating_scale_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC year and half-star value: rating events and their share of the year's events."""
    events = rating_events(read_input(spark, folder, "movie_ratings"))
    per_value = events.groupBy(F.year("event_time").alias("year"), "rating").agg(F.count(F.lit(1)).alias("ratings"))
    # One row per year and value: the window over a year's at most ten values is tiny.
    share = F.col("ratings") / F.sum("ratings").over(Window.partitionBy("year"))
    return per_value.select(F.col("year").cast("int"), "rating", "ratings", share.alias("share"))


RATING_SCALE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT year(to_timestamp(timestamp_event))::INTEGER AS year, rating, count(*) AS ratings
           FROM ({RATING_EVENTS_SQL}) GROUP BY 1, 2)
SELECT year, rating, ratings, ratings / sum(ratings) OVER (PARTITION BY year) AS share FROM c
"""


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per month in which users began rating and months since: how many of them rated in that month.

    Events are first reduced to one row per user and month, so a busy user weighs no more than others.
    """
    months = events.select("userId", F.trunc(F.to_date("event_time"), "month").alias("month")).distinct()
    began = months.withColumn("cohort", F.min("month").over(Window.partitionBy("userId")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = began.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in the cohort's own month, which therefore has the most.
    users = F.max("active_users").over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_users", users).select(
        "cohort", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


@utc_job
def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who began rating in a month still rate in each later month."""
    return retention_cohorts(rating_events(read_input(spark, folder, "movie_ratings")))


USER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT userId, date_trunc('month', to_timestamp(timestamp_event))::DATE AS month FROM ({RATING_EVENTS_SQL})),
c AS (SELECT userId, min(month) AS cohort FROM m GROUP BY userId),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort)
SELECT c.cohort, date_diff('month', c.cohort, m.month)::INTEGER AS months_since, any_value(n.cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(n.cohort_users) AS retention
FROM m JOIN c ON m.userId = c.userId JOIN n ON c.cohort = n.cohort GROUP BY 1, 2
"""
