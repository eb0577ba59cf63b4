"""Data quality queries on the archives, and jobs that merge an incoming batch into stored tables.

Jobs write under `target`, which defaults to a new subdirectory of the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics import census, quality
from facetwire.jobs import merge
from facetwire.jobs.deletions import RetainedTweets
from facetwire.operators.posts import get_latest_profiles
from facetwire.scratch import new_scratch_path
from facetwire.sinks.quarantine import decode_and_quarantine_tweets
from facetwire.sources.tables import read_table, read_tables, spread


def archive_line_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Audit duplicate, empty, malformed and incomplete lines per archive and day."""
    return quality.audit_lines(
        *read_tables(spark, data_dir, "tweet_lines", "rss_lines"), strict
    )


def tweet_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON field in the raw tweets, with its types and first and last seen dates."""
    return census.profile_json_fields(
        spread(read_table(spark, data_dir, "tweet_lines"))
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps, duplicates and late-arriving rows per report and day."""
    return quality.archive_coverage(read_table(spark, data_dir, "tweets"))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ingestion delays, in days, for each report's tweets."""
    return quality.filing_delays(read_table(spark, data_dir, "tweets"))


def tweet_archive_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the tweets table and merge the incoming raw batch into it."""
    target = target or new_scratch_path(spark, "tweet-store")
    merge.merge_tweets(read_table(spark, data_dir, "tweets"), target)
    incoming = decode_and_quarantine_tweets(
        spread(read_table(spark, data_dir, "tweet_lines")), target
    )
    merged = merge.merge_tweets(incoming, target)
    return merged.select(
        "report", "id", "file_day", "action", "created_at", "user_id", "text"
    )


def users_details_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the known users and upsert the archive's latest profiles."""
    target = target or new_scratch_path(spark, "user-store")
    merge.merge_profiles(read_table(spark, data_dir, "known_users"), target)
    return merge.merge_profiles(
        get_latest_profiles(read_table(spark, data_dir, "tweets")), target
    )


def facet_counts_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the facet counts of the tweets table and update them with new posts from the incoming raw batch."""
    target = target or new_scratch_path(spark, "facet-store")
    merge.merge_facet_counts(read_table(spark, data_dir, "tweets"), target)
    incoming = decode_and_quarantine_tweets(
        spread(read_table(spark, data_dir, "tweet_lines")), target
    )
    return merge.merge_facet_counts(incoming, target)


def tweet_deletions_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store existing and incoming tweets with the batch's deletion notices applied, and return an audit summary."""
    tweets, lines = read_tables(spark, data_dir, "tweets", "tweet_lines")
    return (
        RetainedTweets(spark, target or new_scratch_path(spark, "retained-tweets"))
        .load(spread(lines), tweets)
        .account
    )
