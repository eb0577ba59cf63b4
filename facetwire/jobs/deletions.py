"""Maintain a tweet table that applies the deletion notices found in the raw lines.

    <target>/tweets/origin=<origin>/file_day=<day>/   tweets that have not been deleted
    <target>/withdrawn/                               tombstones: commits of every id from a deletion notice

A notice permanently deletes its id across all reports and days. Tombstones are committed before any
rows change, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    sort_array,
    zeroifnull,
)

from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize, temporary_tables
from facetwire.sinks.commits import UpsertTable
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sources.lines import MALFORMED, filter_valid_lines
from facetwire.sources.tables import SCHEMAS, TWEET_COLUMNS
from facetwire.sources.tweet_archive import parse_tweet_lines

STORED, DELIVERED = "stored", "delivered"
DELETE_NOTICE_SCHEMA = "delete struct<statusId bigint>"
FILE_KEYS = ["origin", "report", "file_day"]


class DeletionResult(NamedTuple):
    """A summary (`n_before`, `n_after`, `removed_ids`) per origin, report and day, and the invalid line count."""

    account: DataFrame
    n_bad_lines: int


class RetainedTweets:
    def __init__(self, spark: SparkSession, target: str):
        schema = f"origin string, {SCHEMAS['tweets']}"
        self.table = PartitionedTable(
            spark, f"{target}/tweets", schema, ["origin", "file_day"], order=["report"]
        )
        self.withdrawn = UpsertTable(spark, f"{target}/withdrawn", ["id"])

    def load(
        self, lines: DataFrame, stored_tweets: DataFrame | None = None
    ) -> DeletionResult:
        """Apply a raw batch's deletion notices, then load its tweets and any `stored_tweets`, excluding deleted ids.

        Overwrites existing rows with the same origin, report and day.
        """
        notice_tweet_id = from_json("line", DELETE_NOTICE_SCHEMA)["delete"]["statusId"]
        parsed = materialize(
            parse_tweet_lines(lines.withColumn("named", notice_tweet_id))
        )
        is_notice = isnotnull("named") & ~col("problem").eqNullSafe(MALFORMED)
        self.withdrawn.upsert(
            parsed.filter(is_notice).select(col("named").alias("id")).distinct()
        )
        deleted_ids = self.withdrawn.read().select("id")
        if self.table.exists():
            self._purge(deleted_ids)

        tweets = filter_valid_lines(parsed).select(
            lit(DELIVERED).alias("origin"), *TWEET_COLUMNS
        )
        if stored_tweets is not None:
            tweets = tweets.union(stored_tweets.select(lit(STORED), *TWEET_COLUMNS))
        flagged_tweets = skew_aware_join(
            tweets, deleted_ids.withColumn("removed_id", col("id")), ["id"], "left"
        )
        removed_ids = sort_array(collect_set("removed_id")).alias("removed_ids")
        counts_before = materialize(
            flagged_tweets.groupBy(FILE_KEYS).agg(
                count("*").alias("n_before"), removed_ids
            )
        )
        self.table.replace(
            flagged_tweets.filter(isnull("removed_id")), counts_before.select(FILE_KEYS)
        )

        counts_after = self.table.read().groupBy(FILE_KEYS).count()
        summary = counts_before.join(counts_after, FILE_KEYS, "left").select(
            *FILE_KEYS, "n_before", zeroifnull("count").alias("n_after"), "removed_ids"
        )
        return DeletionResult(
            materialize(summary),
            parsed.filter(isnotnull("problem") & ~is_notice).count(),
        )

    def _purge(self, deleted_ids: DataFrame) -> None:
        """Remove deleted tweets, rewriting only the affected partitions."""
        with temporary_tables():
            existing_tweets = self.table.read()
            partition_keys = self.table.keys
            affected_partitions = materialize(
                skew_aware_join(existing_tweets, deleted_ids, ["id"], "left_semi")
                .select(partition_keys)
                .distinct()
            )
            # Safe to broadcast: there are at most two partitions per calendar day.
            partition_rows = existing_tweets.join(
                broadcast(affected_partitions), partition_keys, "left_semi"
            )
            self.table.replace(
                skew_aware_join(partition_rows, deleted_ids, ["id"], "left_anti"),
                affected_partitions,
            )
