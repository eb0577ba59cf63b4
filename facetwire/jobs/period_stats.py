"""Write the statistics for tweet reports as TSV, partitioned by report and period.

    <target>/facets/report=<report>/period=<period>/facet=<name>/   n and item, sorted by n descending
    <target>/users_details/report=<report>/period=<period>/         each author's latest profile in the partition
    <target>/tweets/report=<report>/period=<period>/                the tweet listing, if requested

A run overwrites only its own reports and periods, including those that no longer have tweets.
`saved-report` builds panels from `<target>/facets` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, translate

from facetwire import folders
from facetwire.analytics.listings import build_tweet_listing
from facetwire.functions.formats import tsv_line
from facetwire.jobs.tweet_stats import LISTED_FIELDS, format_profile_line
from facetwire.operators.facets import count_tweet_facets
from facetwire.operators.periods import hyphenate_period, period, select_periods
from facetwire.operators.posts import get_latest_profiles
from facetwire.scratch import discard, materialize
from facetwire.session import run_concurrently
from facetwire.sinks.text_files import write_facets, write_lines

KEYS = ("report", "period")


def write_requested_stats(tweets: DataFrame, requests: DataFrame, target: str) -> None:
    """Write statistics for each requested period, plus its listing if any of its requests sets `with_tweets`."""
    period_tweets = select_periods(tweets, requests)
    listing_tweets = select_periods(tweets, requests.filter("with_tweets"))
    write_period_stats(
        *(
            df.withColumn("period", period())
            for df in (period_tweets, listing_tweets, requests)
        ),
        target,
    )


def write_period_stats(
    tweets: DataFrame, listing_tweets: DataFrame, periods: DataFrame, target: str
) -> DataFrame:
    """Overwrite the statistics for `periods` and return their facet counts. All three DataFrames must contain `KEYS`."""
    partitions = _with_period_partition(periods).select(*KEYS).distinct()

    def write_counts() -> DataFrame:
        counts = materialize(count_tweet_facets(tweets, KEYS))
        write_facets(_with_period_partition(counts), f"{target}/facets", partitions)
        return counts

    def write_dataset(df: DataFrame, line: Column, dataset_name: str) -> None:
        lines = materialize(
            _with_period_partition(df).select(*KEYS, line.alias("line"))
        )
        write_lines(lines, col("line"), f"{target}/{dataset_name}", partitions)
        discard(lines)

    counts, *_ = run_concurrently(
        tweets.sparkSession,
        write_counts,
        lambda: write_dataset(
            get_latest_profiles(tweets, *KEYS), format_profile_line(), "users_details"
        ),
        lambda: write_dataset(
            build_tweet_listing(listing_tweets, *KEYS),
            tsv_line(*LISTED_FIELDS),
            "tweets",
        ),
    )
    return counts


def read_period_profiles(spark: SparkSession, target: str) -> DataFrame:
    """Read each saved profile `line` with its report, period and the ids parsed from its first two fields."""
    path = f"{target}/users_details"
    schema = "line string, report string, period string"
    has_profiles = folders.has_match(spark, f"{folders.escape_glob(path)}/report=*")
    profile_lines = (
        spark.read.schema(schema).text(path)
        if has_profiles
        else spark.createDataFrame([], schema)
    )
    tweet_id, user_id = (
        split_part("line", lit("\t"), lit(position)).cast("bigint")
        for position in (1, 2)
    )
    normalized_period = translate("period", "-", "/").alias("period")
    return profile_lines.select(
        "report",
        normalized_period,
        user_id.alias("user_id"),
        tweet_id.alias("tweet_id"),
        "line",
    )


def _with_period_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("period", hyphenate_period(col("period")))
