"""Streaming tweet aggregations: facet counts per report, daily panels and windowed hashtag counts.

Running totals are kept in Spark's state store, and each micro-batch upserts only the rows that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from facetwire.functions.dates import utc_day
from facetwire.functions.text import digest
from facetwire.operators.facets import (
    HASHTAGS,
    MENTIONS,
    MIN_COUNT,
    TWEET_FACETS,
    USERS,
    count_facets,
)
from facetwire.operators.panels import TOP_TWEET_ITEMS
from facetwire.operators.posts import select_posts, explode_hashtags
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.scratch import discard, materialize
from facetwire.sinks.commits import UpsertTable
from facetwire.sources.lines import bad_lines, filter_valid_lines
from facetwire.sources.tweet_archive import parse_tweet_lines
from facetwire.streaming.base import (
    StreamingJob,
    deduplicate_stream,
    drop_late_tweets,
    too_late,
)


def _deduplicate_posts(tweets: DataFrame, *keys: str) -> DataFrame:
    """Emit each post once. State stores only a hash per post, since duplicates can arrive arbitrarily late."""
    posts = select_posts(tweets, *keys)
    return deduplicate_stream(
        posts.withColumn("post", digest(*posts.columns)), ["post"]
    )


class FacetCounts(StreamingJob):
    """Maintain counts for the nine facets of every report from a stream of raw tweet lines."""

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.target}/counts", ["report", "facet", "item"]
        )

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        parsed = parse_tweet_lines(lines)
        counts = count_facets(
            _deduplicate_posts(filter_valid_lines(parsed), "report"),
            TWEET_FACETS,
            ["report"],
        )
        return [
            self._for_each_batch(counts, self.table.upsert, "update"),
            self.set_aside(bad_lines(parsed), "bad_lines"),
        ]

    def read(self) -> DataFrame:
        return self.table.read().drop("commit")


class DailyPanels(StreamingJob):
    """Maintain each day's top hashtags, mentions and authors, updating them when late tweets arrive."""

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.target}/panels", ["day", "facet", "rank"]
        )

    def start(self, tweets: DataFrame) -> list[StreamingQuery]:
        posts = _deduplicate_posts(tweets).withColumn("day", utc_day("created_at"))
        counts = count_facets(posts, [HASHTAGS, MENTIONS, USERS], ["day"])
        return [self._for_each_batch(counts, self._refresh, "update")]

    def _refresh(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Re-rank the stored top k together with the batch's top k, which suffices because counts never decrease."""
        panel_keys = ["day", "facet"]
        panels = batch_top_k = materialize(
            top_k(updated_counts, panel_keys, count_desc_order(), TOP_TWEET_ITEMS)
        )
        if self.table.exists(before=batch_id):
            stored_top_k = (
                self.table.read(before=batch_id)
                .drop("commit")
                .join(batch_top_k, panel_keys, "left_semi")
            )
            totals = (
                batch_top_k.unionByName(stored_top_k)
                .groupBy(*panel_keys, "item")
                .agg(F.max("n").alias("n"))
            )
            panels = top_k(totals, panel_keys, count_desc_order(), TOP_TWEET_ITEMS)
        self.table.upsert(panels, batch_id)
        discard(batch_top_k)

    def read(self) -> DataFrame:
        return self.table.read().select("day", "facet", "rank", "item", "n")


class HashtagWindows(StreamingJob):
    """Count tweets per hashtag in 24-hour windows that slide every 6 hours, including open windows.

    The watermark evicts a window's state once no row within the allowed lateness can fall into it.
    """

    needs_day_order = True

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.target}/windows", ["window_start", "tag"]
        )

    def start(self, tweets: DataFrame) -> list[StreamingQuery]:
        hashtags = explode_hashtags(
            drop_late_tweets(
                tweets.select("id", "created_at", "file_day", "hashtag_entities")
            )
        )
        counts = (
            deduplicate_stream(hashtags.select("id", "at", "tag"), ["id", "at", "tag"])
            .groupBy(window("at", "24 hours", "6 hours"), "tag")
            .agg(count("*").alias("n"))
            .filter(col("n") >= MIN_COUNT)
            .select(col("window.start").alias("window_start"), "tag", "n")
        )
        return [
            self._for_each_batch(counts, self.table.upsert, "update"),
            self.set_aside(too_late(tweets), "too_late"),
        ]

    def read(self) -> DataFrame:
        return self.table.read().drop("commit")
