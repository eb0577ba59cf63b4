"""Queries on authors and the account interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics import network, users
from facetwire.operators.posts import get_latest_profiles
from facetwire.sources.tables import read_table


def users_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user."""
    return get_latest_profiles(read_table(spark, data_dir, "tweets"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's tweet volume, active days and posting frequency."""
    return users.summarize_activity(read_table(spark, data_dir, "tweets"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each profile with its validity date range (SCD Type 2)."""
    return users.build_profile_history(read_table(spark, data_dir, "tweets"))


def shared_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find screen names that have belonged to more than one user."""
    return users.shared_screen_names(read_table(spark, data_dir, "tweets"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes in each user's follower count."""
    return users.follower_growth(read_table(spark, data_dir, "tweets"))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each search's new authors."""
    return users.author_retention(read_table(spark, data_dir, "tweets"))


def search_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors and tweets shared by each pair of searches."""
    return users.audience_overlap(read_table(spark, data_dir, "tweets"))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edges of the mention graph, weighted by mention count."""
    return network.build_mention_edges(read_table(spark, data_dir, "tweets"))


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank in the mention graph."""
    return network.influence(read_table(spark, data_dir, "tweets"))


def mutual_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual mention graph."""
    return network.mutual_groups(read_table(spark, data_dir, "tweets"))


def timeline_mention_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance in mention hops from the nearest account with a collected timeline."""
    return network.distance_from_timelines(read_table(spark, data_dir, "tweets"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's root and depth in its reply thread."""
    return network.build_reply_threads(read_table(spark, data_dir, "tweets"))


def reply_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answered tweet counts and response times for each report."""
    return network.response_times(read_table(spark, data_dir, "tweets"))
