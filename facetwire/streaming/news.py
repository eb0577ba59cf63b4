"""Streaming jobs that process news, alone or combined with tweets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from facetwire import folders
from facetwire.analytics.news import filter_news_with_link
from facetwire.functions.dates import day_start_ms, utc_day
from facetwire.functions.text import digest
from facetwire.operators.facets import MIN_COUNT
from facetwire.operators.keywords import (
    TWEET_KEY_COLUMNS,
    WatchList,
    union_as_items,
    filter_dated_items,
    origin_counts,
    parse_news_with_key,
    explode_matched_words,
    select_tweet_keys,
)
from facetwire.operators.posts import explode_links
from facetwire.scratch import discard, materialize, temporary_tables
from facetwire.sinks.commits import AppendOnlyTable, UpsertTable
from facetwire.sources.lines import bad_lines, filter_valid_lines
from facetwire.sources.news_archive import NEWS_FIELDS, decode_news, parse_news_lines
from facetwire.streaming.base import (
    StreamingJob,
    deduplicate_stream,
    drop_late_tweets,
    deduplicate_locally,
)

DAYS_BEFORE_NEWS = 1
DAYS_AFTER_NEWS = 3
LINK_SALT_BUCKETS = 16


class NewItems(StreamingJob):
    """Emit each news item once with its first-seen day, however long its feed keeps redelivering it.

    The state store holds a hash of every line seen, and only new lines are parsed.
    """

    @property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.target}/items")

    @property
    def quarantine(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.target}/bad_lines")

    def start(self, news_lines: DataFrame) -> list[StreamingQuery]:
        keyed = news_lines.withColumn("key", digest("line"))
        # Stream deduplication keeps an arbitrary copy, so use it only to flag new keys; the batch picks the earliest.
        new_keys = deduplicate_stream(keyed.select("key"), ["key"]).withColumn(
            "is_new", lit(True)
        )
        copies = keyed.select(
            "key",
            struct("file_day", *news_lines.drop("file_day").columns).alias("copy"),
        )
        return [
            self._for_each_batch(
                copies.unionByName(new_keys, allowMissingColumns=True), self._publish
            )
        ]

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.groupBy("key").agg(
            F.min("copy").alias("first"), bool_or("is_new").alias("is_new")
        )
        parsed = materialize(parse_news_lines(lines.filter("is_new").select("first.*")))
        self.quarantine.write(bad_lines(parsed), batch_id)
        self.table.write(filter_valid_lines(parsed), batch_id)
        discard(parsed)

    def read(self) -> DataFrame:
        return self.table.read().select(
            col("file_day").alias("first_day"), *NEWS_FIELDS
        )


class KeywordAlerts(StreamingJob):
    """Emit an alert for each watched word and day with two or more mentions across tweets and news."""

    @property
    def items(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.target}/items")

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.target}/alerts", ["word", "day"])

    @property
    def by_source(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.target}/sources", ["word", "day", "source"]
        )

    def start(
        self, tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame
    ) -> list[StreamingQuery]:
        watch_list = WatchList(watch_words)
        posts = select_tweet_keys(tweets)
        lines = news_lines.select("line")
        if watch_list.is_inline:
            # A short watch list can filter the stream directly, so only matching rows are kept in state.
            posts, lines = self._mentioning(watch_list, posts, lines)
        combined = posts.unionByName(lines, allowMissingColumns=True)
        deduplicated = deduplicate_stream(
            combined.withColumn("key", digest(*TWEET_KEY_COLUMNS, "line")), ["key"]
        )
        return [self._for_each_batch(deduplicated, partial(self._match, watch_list))]

    @staticmethod
    def _mentioning(
        watch_list: WatchList, posts: DataFrame, lines: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            watch_list.mentioning(posts, "text", wildcards=True),
            watch_list.mentioning(lines, "line", wildcards=False),
        )

    def _match(self, watch_list: WatchList, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            new_rows = materialize(batch_df.drop("key"))
            posts = new_rows.filter(col("text").isNotNull()).drop("line")
            lines = new_rows.filter(col("line").isNotNull()).drop(*TWEET_KEY_COLUMNS)
            if not watch_list.is_inline:
                posts, lines = self._mentioning(watch_list, posts, lines)
            self._alert(
                self.items.write(
                    explode_matched_words(
                        union_as_items(posts, parse_news_with_key(lines))
                    ),
                    batch_id,
                ),
                batch_id,
            )

    def _alert(self, items: DataFrame, batch_id: int) -> None:
        """Add new items to the per-source counts and recompute alerts for the affected words and days."""
        counts, keys = self.by_source, self.table.keys
        sums = [F.sum(name).alias(name) for name in ("n_tweets", "n_news")]
        increments = (
            filter_dated_items(items)
            .fillna("", ["source"])
            .groupBy(*counts.keys)
            .agg(*origin_counts())
        )
        current = increments.withColumn("commit", lit(batch_id))
        if counts.exists(before=batch_id):
            previous = counts.read(
                before=batch_id, within=materialize(increments.select(*keys).distinct())
            )
            current = (
                current.unionByName(previous)
                .groupBy(*counts.keys)
                .agg(*sums, F.max("commit").alias("commit"))
            )
        # Covers every source for the batch's words and days, which is all that either upsert needs.
        current = materialize(current)
        counts.upsert(current.filter(col("commit") == batch_id), batch_id)

        totals = current.groupBy(*keys).agg(
            *sums, count_if(col("source") != "").alias("n_sources")
        )
        self.table.upsert(
            totals.filter(col("n_tweets") + col("n_news") >= MIN_COUNT), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("commit")


class NewsTweetMatches(StreamingJob):
    """Join tweets to the recent articles they link to, regardless of which arrives first.

    The stream-stream join uses watermarks to evict a row from state once no future row can match it.
    Articles are replicated across `num_salts` salt buckets to spread a viral link's tweets over that many tasks.
    The checkpointed state depends on the salt count, so restarting with a different count is rejected.
    """

    needs_day_order = True

    @property
    def table(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.target}/matches")

    def start(
        self,
        tweets: DataFrame,
        news_lines: DataFrame,
        num_salts: int = LINK_SALT_BUCKETS,
    ) -> list[StreamingQuery]:
        self._keep_salts(num_salts)
        file_day_start = timestamp_millis(day_start_ms("file_day"))
        articles = filter_news_with_link(decode_news(news_lines)).select(
            col("link").alias("news_link"),
            col("file_day").alias("news_day"),
            file_day_start.alias("news_at"),
        )
        news = deduplicate_stream(
            articles.withWatermark("news_at", "1 day"), ["news_link", "news_at"]
        ).withColumn("news_salt", explode(sequence(lit(0), lit(num_salts - 1))))
        links = explode_links(
            drop_late_tweets(tweets.select("id", "created_at", "file_day", "text"))
        )
        shares = deduplicate_locally(
            links.select("link", "id", "created_at", "at"), ["link", "id", "at"]
        ).withColumn("salt", pmod(F.hash("id"), lit(num_salts)))
        # Intervals depend on the session time zone, so pad them by a day here; `_record` applies the exact bounds.
        in_time_range = col("at").between(
            col("news_at") - expr(f"INTERVAL {DAYS_BEFORE_NEWS + 1} DAYS"),
            col("news_at") + expr(f"INTERVAL {DAYS_AFTER_NEWS + 2} DAYS"),
        )
        keys_match = (col("link") == col("news_link")) & (
            col("salt") == col("news_salt")
        )
        return [
            self._for_each_batch(
                shares.join(news, keys_match & in_time_range), self._record
            )
        ]

    def _keep_salts(self, num_salts: int) -> None:
        """Validate and persist the salt count. If it changed, new rows would miss their matches in the join state."""
        marker_dir = f"{self.target}/progress/salts"
        file_system, marker = folders.resolve_hadoop_path(
            self.spark, f"{marker_dir}/{num_salts}"
        )
        if num_salts < 1 or (
            folders.exists(self.spark, marker_dir) and not file_system.exists(marker)
        ):
            raise ValueError(
                f"the number of salts must be positive, and the one noted in {marker_dir} at the first start"
            )
        file_system.createNewFile(marker)

    def _record(self, candidates: DataFrame, batch_id: int) -> None:
        lag_days = datediff(utc_day("created_at"), "news_day")
        matches = candidates.filter(
            lag_days.between(-DAYS_BEFORE_NEWS, DAYS_AFTER_NEWS)
        )
        self.table.write(
            self._earliest(matches.withColumnRenamed("id", "tweet_id")), batch_id
        )

    @staticmethod
    def _earliest(matches: DataFrame) -> DataFrame:
        return matches.groupBy("link", "tweet_id").agg(
            F.min("news_day").alias("news_day"), F.min("created_at").alias("created_at")
        )

    def read(self) -> DataFrame:
        return self._earliest(self.table.read())
