"""Compute statistics for a set of raw tweet files and write them as tab-separated text.

<target>/facets/facet=<name>/   n and item, sorted by n descending
<target>/users_details/         tweet id, user id and the latest profile of each user
<target>/tweets/                cleaned text, screen name and id, if requested
<target>/bad_lines/             Parquet: lines that are not valid tweets, with source file and reason
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from facetwire import folders
from facetwire.analytics.listings import build_tweet_listing
from facetwire.functions.formats import tsv_line
from facetwire.operators.facets import MIN_COUNT, count_tweet_facets
from facetwire.operators.posts import get_latest_profiles
from facetwire.scratch import materialize
from facetwire.session import run_concurrently
from facetwire.sinks.quarantine import set_aside
from facetwire.sinks.text_files import write_facets, write_lines
from facetwire.sources.lines import filter_valid_lines
from facetwire.sources.tables import PROFILE_FIELDS
from facetwire.sources.tweet_archive import parse_tweet_lines, read_tweet_lines

OUTPUTS = ("facets", "users_details", "tweets", "bad_lines")
# Marks a target as owned by this job, so a rerun never overwrites directories written by something else.
TARGET_MARKER = "_tweet_stats"
LISTED_FIELDS = ("text", "screen_name", "id")


class TweetStats(NamedTuple):
    counts: DataFrame
    n_bad_lines: int


def run_tweet_stats(
    spark: SparkSession,
    source: str,
    target: str,
    with_tweets: bool = False,
    min_count: int = MIN_COUNT,
) -> TweetStats:
    """Compute statistics for the files under `source` (a directory or glob), overwriting any previous run in `target`."""
    if not folders.exists(spark, f"{target}/{TARGET_MARKER}"):
        if any(folders.exists(spark, f"{target}/{name}") for name in OUTPUTS):
            raise FileExistsError(f"{target} holds folders that this job did not write")
        file_system, marker_path = folders.resolve_hadoop_path(
            spark, f"{target}/{TARGET_MARKER}"
        )
        file_system.createNewFile(marker_path)
    parsed = materialize(parse_tweet_lines(read_tweet_lines(spark, source)))
    tweets = filter_valid_lines(parsed)
    writers = [
        partial(_write_counts, tweets, target, min_count),
        partial(set_aside, parsed, f"{target}/bad_lines"),
        partial(write_profiles, tweets, target),
    ]
    if with_tweets or folders.exists(spark, f"{target}/tweets"):
        listing = build_tweet_listing(tweets).filter(lit(with_tweets))
        writers.append(
            partial(write_lines, listing, tsv_line(*LISTED_FIELDS), f"{target}/tweets")
        )
    counts, n_bad_lines, *_ = run_concurrently(spark, *writers)
    return TweetStats(counts, n_bad_lines)


def _write_counts(tweets: DataFrame, target: str, min_count: int) -> DataFrame:
    counts = materialize(count_tweet_facets(tweets, min_count=min_count))
    write_facets(counts, f"{target}/facets")
    return counts


def format_profile_line() -> Column:
    """Format a user's latest profile as a TSV line with twelve fields."""
    return tsv_line("tweet_id", "user_id", *PROFILE_FIELDS)


def write_profiles(tweets: DataFrame, target: str) -> None:
    write_lines(
        get_latest_profiles(tweets), format_profile_line(), f"{target}/users_details"
    )


def read_profile_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read each saved profile `line`, parsing `user_id` from its second field."""
    user_id = split_part("value", lit("\t"), lit(2)).cast("bigint")
    return spark.read.text(f"{target}/users_details").select(
        user_id.alias("user_id"), col("value").alias("line")
    )
