"""Incrementally merge a new batch into the stored tweets, profiles and facet counts.

Each merge is a single commit containing only the changed rows. An interrupted merge leaves the
previous table version readable, and merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from facetwire.functions.text import digest
from facetwire.operators.facets import MIN_COUNT, TWEET_FACETS, count_facets
from facetwire.operators.posts import POST_COLUMNS, deduplicate_posts
from facetwire.operators.ranking import latest_per_key
from facetwire.scratch import materialize
from facetwire.sinks.commits import AppendOnlyTable, UpsertTable
from facetwire.sources.tables import PROFILE_FIELDS, TWEET_COLUMNS


def _upsert_newer(
    table: UpsertTable, incoming: DataFrame, version_column: str
) -> DataFrame:
    """Insert new keys, and update existing rows only if the incoming `version_column` is greater.

    Returns the full table with the `action` this merge took for each row.
    """
    stored_version = col("_known")
    if table.exists():
        joined = incoming.join(
            table.read().select(*table.keys, col(version_column).alias("_known")),
            table.keys,
            "left",
        )
    else:
        joined = incoming.withColumn("_known", lit(None))
    action = when(stored_version.isNull(), "inserted").when(
        col(version_column) > stored_version, "updated"
    )
    commit_number = table.upsert(
        joined.select(*incoming.columns, action.alias("action")).dropna(subset="action")
    )
    applied_action = when(col("commit") == commit_number, col("action")).otherwise(
        "kept"
    )
    return table.read().select(*incoming.columns, applied_action.alias("action"))


def merge_tweets(tweets: DataFrame, target: str) -> DataFrame:
    """Upsert the latest fetched version of each tweet per report into `<target>/tweets`; ties keep the stored row."""
    table = UpsertTable(tweets.sparkSession, f"{target}/tweets", ["report", "id"])
    latest_tweets = latest_per_key(
        tweets.select(*TWEET_COLUMNS), table.keys, ["file_day", "created_at", "user_id"]
    )
    return _upsert_newer(table, latest_tweets, "file_day")


def merge_profiles(profiles: DataFrame, target: str) -> DataFrame:
    """Upsert one profile per user into `<target>/users`, unless the stored `tweet_id` is the same or newer."""
    table = UpsertTable(profiles.sparkSession, f"{target}/users", ["user_id"])
    return _upsert_newer(
        table, profiles.select("user_id", "tweet_id", *PROFILE_FIELDS), "tweet_id"
    )


def merge_facet_counts(
    tweets: DataFrame, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Add counts for unprocessed posts to `<target>/counts`; return each item's `n_before` and `n`.

    Items below `min_count` are stored too, since a later batch may bring them up to the
    threshold. Post fingerprints are committed first, but take effect only once the counts with
    the same commit number are written, so retrying an interrupted run never double-counts.
    """
    counted_posts = AppendOnlyTable(tweets.sparkSession, f"{target}/counted_posts")
    table = UpsertTable(tweets.sparkSession, f"{target}/counts", ["facet", "item"])
    commit_number = table.next_number()

    posts = deduplicate_posts(tweets).withColumn("post", digest(*POST_COLUMNS))
    if table.exists():
        posts = posts.join(
            counted_posts.read(counted_posts.numbers(before=commit_number)),
            "post",
            "left_anti",
        )
    posts = materialize(posts)
    counted_posts.write(posts.select("post"), commit_number)

    increments = count_facets(posts, TWEET_FACETS, min_count=1)
    if table.exists():
        increments = increments.join(
            table.read().select(*table.keys, col("n").alias("n_before")),
            table.keys,
            "left",
        )
    else:
        increments = increments.withColumn("n_before", lit(0).cast("bigint"))
    n_before = zeroifnull("n_before")
    table.upsert(
        increments.select(
            *table.keys, n_before.alias("n_before"), (n_before + col("n")).alias("n")
        ),
        commit_number,
    )

    pre_merge_count = when(col("commit") == commit_number, col("n_before")).otherwise(
        col("n")
    )
    return (
        table.read()
        .filter(col("n") >= min_count)
        .select(*table.keys, pre_merge_count.alias("n_before"), "n")
    )
