"""Queries on tweet content and posting activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics import content, hashtags, listings, rankings, volume
from facetwire.operators.facets import count_tweet_facets
from facetwire.sources.tables import read_table, read_tables

READER_ZONES = ("UTC", "Europe/Paris", "America/New_York")


def tweet_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all nine facets across the whole archive."""
    return count_tweet_facets(read_table(spark, data_dir, "tweets"))


def facets_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all nine facets per report (search or timeline)."""
    return count_tweet_facets(read_table(spark, data_dir, "tweets"), ["report"])


def distinct_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived tweets, deduplicated across repeated fetches."""
    return content.deduplicate_posts_with_counts(read_table(spark, data_dir, "tweets"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and the posts that contain it."""
    return content.word_counts(read_table(spark, data_dir, "tweets"))


def client_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and distinct authors per client app."""
    return content.app_counts(read_table(spark, data_dir, "tweets"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top words by TF-IDF score."""
    return content.distinctive_words(read_table(spark, data_dir, "tweets"))


def top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's most retweeted messages."""
    return content.top_retweets(read_table(spark, data_dir, "tweets"))


def media_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first author and sharing metrics for each shared image."""
    return content.media_spread(read_table(spark, data_dir, "tweets"))


def linked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most linked domains in each report's tweets."""
    return content.linked_sites(read_table(spark, data_dir, "tweets"))


def tweet_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated tweets formatted for a report listing."""
    return listings.build_tweet_listing(read_table(spark, data_dir, "tweets"))


def tweet_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of each report's tweets."""
    return listings.sample_tweet_listing(read_table(spark, data_dir, "tweets"))


def media_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's most shared images as HTML."""
    return listings.build_media_listing(read_table(spark, data_dir, "tweets"))


def top_users_dictionary_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top authors and mentions, breaking ties in dictionary order."""
    return rankings.top_users_in_dictionary_order(read_table(spark, data_dir, "tweets"))


def panel_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month rank changes for each report's top items."""
    return rankings.rank_changes(read_table(spark, data_dir, "tweets"))


def top_mentions_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's most mentioned accounts, joined to their latest profiles."""
    return rankings.top_mentions_with_profiles(read_table(spark, data_dir, "tweets"))


def hashtag_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each top hashtag's count that comes from its most active author."""
    return rankings.hashtag_concentration(read_table(spark, data_dir, "tweets"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-growing hashtags for each day."""
    return hashtags.trending_hashtags(read_table(spark, data_dir, "tweets"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring hashtags."""
    return hashtags.hashtag_pairs(read_table(spark, data_dir, "tweets"))


def period_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, page name and input volume of each requested report."""
    return volume.request_volumes(
        *read_tables(spark, data_dir, "tweets", "report_requests")
    )


def tweets_by_local_day(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = READER_ZONES
) -> DataFrame:
    """Return daily tweet counts in each of the given time zones."""
    return volume.posts_by_local_day(read_table(spark, data_dir, "tweets"), zones)


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's tweets by day of week and hour."""
    return volume.activity_by_hour(read_table(spark, data_dir, "tweets"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact tweet, author and reply counts by report, month and day."""
    return volume.volume_rollup(read_table(spark, data_dir, "tweets"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each report's daily tweet volume."""
    return volume.volume_spikes(read_table(spark, data_dir, "tweets"))
