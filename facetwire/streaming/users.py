"""Per-user streaming jobs on tweets: latest profiles and posting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from facetwire.functions.dates import day_start_ms, time_bucket
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.posts import get_latest_profiles
from facetwire.scratch import discard, materialize
from facetwire.sinks.commits import AppendOnlyTable, UpsertTable
from facetwire.sources.tables import PROFILE_FIELDS
from facetwire.streaming.base import (
    MAX_DELAY_DAYS,
    StreamingJob,
    deduplicate_stream,
    drop_late_tweets,
    too_late,
)

SESSION_GAP_MS = 30 * 60_000
SESSION_COLUMNS = ("user_id", "first_at", "last_at", "n_tweets")


class LatestProfiles(StreamingJob):
    """Maintain the latest profile for each user. An older tweet that arrives out of order never overwrites it."""

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.target}/users", ["user_id"])

    def start(self, tweets: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                get_latest_profiles(tweets), self.table.upsert, "update"
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read().select("tweet_id", "user_id", *PROFILE_FIELDS)


def merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each user's session fragments that are at most `SESSION_GAP_MS` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("starts", col("first_at") - previous_end > SESSION_GAP_MS)
        .withColumn("session", count_if("starts").over(user_window))
        .groupBy("user_id", "session")
        .agg(F.min("first_at"), F.max("last_at"), F.sum("n_tweets"))
        .drop("session")
        .toDF(*SESSION_COLUMNS)
    )


class PostingSessions(StreamingJob):
    """Sessionize each author's tweets, ending a session after more than 30 minutes of inactivity.

    Tweets in the same half-hour bucket always share a session, so they are pre-aggregated, which limits
    any account to 48 fragments a day. Each batch commits the sessions that it closed and those still
    open; only the open ones are carried over to the next batch.
    """

    needs_day_order = True

    @property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.target}/sessions")

    def start(self, tweets: DataFrame) -> list[StreamingQuery]:
        on_time_tweets = drop_late_tweets(
            tweets.select("user_id", "id", "created_at", "file_day")
        )
        posts = deduplicate_stream(on_time_tweets, ["user_id", "id", "at"])
        return [
            self._for_each_batch(posts, self._extend),
            self.set_aside(too_late(tweets), "too_late"),
        ]

    def _extend(self, posts: DataFrame, batch_id: int) -> None:
        buckets = materialize(
            posts.groupBy(
                "user_id", time_bucket("created_at", SESSION_GAP_MS).alias("slot")
            ).agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("n_tweets"),
                F.max("file_day").alias("file_day"),
            )
        )
        fragments = buckets.select(*SESSION_COLUMNS)
        if (last_commit := self.table.last(before=batch_id)) is not None:
            fragments = fragments.union(
                self.table.read([last_commit])
                .filter(~col("closed"))
                .select(*SESSION_COLUMNS)
            )
        watermark_ms = scalar_aggregate(
            buckets, day_start_ms(date_sub(F.max("file_day"), MAX_DELAY_DAYS))
        )
        is_closed = coalesce(col("last_at") + SESSION_GAP_MS < watermark_ms, lit(False))
        self.table.write(
            merge_sessions(fragments).withColumn("closed", is_closed), batch_id
        )
        discard(buckets)

    def read(self) -> DataFrame:
        commit_ids = self.table.numbers()
        sessions = self.table.read(commit_ids)
        return sessions.filter(
            col("closed") | (col("commit") == commit_ids[-1])
        ).select(*SESSION_COLUMNS)
