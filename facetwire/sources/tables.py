"""Schemas and readers for the library's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire import folders

PROFILE_TYPES = {
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "description": "string",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "lang": "string",
    "bigger_profile_image_url_https": "string",
}
PROFILE_FIELDS = tuple(PROFILE_TYPES)
PROFILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PROFILE_TYPES.items())

TWEET_TYPES = {
    "id": "bigint",
    "created_at": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "in_reply_to_screen_name": "string",
    "in_reply_to_status_id": "bigint",
    "hashtag_entities": "array<struct<text string, start int, end int>>",
    "user_mention_entities": "array<struct<screen_name string, name string, id bigint, start int, end int>>",
    "media_entities": "array<struct<media_url_https string, media_url string, id bigint, start int, end int>>",
    "user_id": "bigint",
    "author": f"struct<{PROFILE_SCHEMA}>",
    "report": "string",
    "file_day": "date",
}
TWEET_COLUMNS = tuple(TWEET_TYPES)

SCHEMAS = {
    "tweets": ", ".join(f"{name} {dtype}" for name, dtype in TWEET_TYPES.items()),
    "tweet_lines": "line string, report string, file_day date",
    "rss_lines": "line string, file_day date",
    "known_users": f"user_id bigint, tweet_id bigint, {PROFILE_SCHEMA}",
    "facet_lines": "line string, report string, period string, facet string",
    "watch_words": "word string",
    "report_requests": (
        "request_id bigint, report string, yyyy string, mm string, dd string, top_n int, with_tweets boolean"
    ),
}

# Partition column that splits each ingested day's reports into buckets.
BUCKET = "bucket"

# Path prefixes of the two report types in the tweet archive.
SEARCHES = "searches/"
TIMELINES = "timelines/"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a partitioned directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.drop(BUCKET)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table found in `data_dir` as a temporary view of the same name."""
    for name in SCHEMAS:
        if folders.exists(spark, f"{data_dir}/{name}.parquet"):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
