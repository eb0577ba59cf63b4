"""Facet counts per report and day, with support for late-arriving tweets and resumable backfills."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from facetwire.functions.dates import day_start_ms, utc_day
from facetwire.operators.facets import MIN_COUNT, TWEETS_BY_DAY, count_tweet_facets
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import discard, materialize
from facetwire.session import ROWS_PER_TASK, get_shuffle_partitions, get_size_limit
from facetwire.sinks.commits import COMPACT_AFTER, AppendOnlyTable
from facetwire.sinks.partitions import PartitionedTable

DAYS_PER_BATCH = 31
# A task that aggregates whole periods does the work of two stages, so it gets a fraction of the usual row count.
TASKS_PER_SHARE = 4
# Fewer rows don't justify the overhead of a separate task and output file.
MIN_TASK_ROWS = 10_000
LEDGER_SCHEMA = "report string, file_day date, n_rows bigint, n_posts bigint, n_facet_rows bigint, n_total bigint"


class PeriodFacets:
    """Facet counts per report and UTC posting day. Each run fully replaces only the periods it processes.

    There are too many periods to partition by. Instead, a run commits its counts, then a manifest
    of its periods, and each period is read from the latest run that lists it. An interrupted run
    therefore has no visible effect. Reads start from a periodically written snapshot.
    """

    KEYS = ("report", "day")

    def __init__(
        self, spark: SparkSession, target: str, compact_after: int = COMPACT_AFTER
    ):
        self._compact_after = compact_after
        self._snapshots = AppendOnlyTable(spark, f"{target}/snapshots")
        self._facets = AppendOnlyTable(spark, f"{target}/facets")
        self._periods = AppendOnlyTable(spark, f"{target}/periods")

    def refresh(self, tweets: DataFrame, new_tweets: DataFrame | None = None) -> int:
        """Recompute every period in `tweets`, or only those affected by `new_tweets` if given.

        Returns the 1-based run number.
        """
        dated_tweets = tweets.withColumn("day", utc_day("created_at"))
        if new_tweets is None:
            period_sizes = self._sizes(dated_tweets)
            periods = period_sizes.select(*self.KEYS)
        else:
            periods = materialize(
                new_tweets.select(
                    "report", utc_day("created_at").alias("day")
                ).distinct()
            )
            # A literal lower bound on the stored column allows predicate pushdown to skip older files.
            start_ms = periods.agg(day_start_ms(F.min("day"))).first()[0]
            dated_tweets = skew_aware_join(
                dated_tweets.filter(col("created_at") >= lit(start_ms)),
                periods,
                self.KEYS,
                "left_semi",
            )
            period_sizes = self._sizes(dated_tweets)
        run = len(self._periods.numbers()) + 1
        self._facets.write(
            self._count(dated_tweets, period_sizes).sortWithinPartitions(
                "day", "report"
            ),
            run,
        )
        self._periods.write(periods, run)
        discard(periods, period_sizes)
        if run - max(self._snapshots.numbers(), default=0) >= self._compact_after:
            self._snapshots.write(self.read(), run)
        return run

    def read(self) -> DataFrame:
        """Return the current counts (report, day, facet, item, n) with the `run` that wrote them."""
        snapshot_run = max(self._snapshots.numbers(), default=0)
        snapshot = (
            self._snapshots.read([snapshot_run]).drop("commit")
            if snapshot_run
            else None
        )
        newer_runs = [run for run in self._periods.numbers() if run > snapshot_run]
        if snapshot_run and not newer_runs:
            return snapshot
        latest_runs = (
            self._periods.read(newer_runs)
            .groupBy(*self.KEYS)
            .agg(F.max("commit").alias("commit"))
        )
        latest_counts = skew_aware_join(
            self._facets.read(newer_runs), latest_runs, latest_runs.columns, "left_semi"
        )
        updates = latest_counts.select(
            *self.KEYS, "facet", "item", "n", col("commit").cast("int").alias("run")
        )
        return (
            updates.unionByName(
                skew_aware_join(snapshot, latest_runs, self.KEYS, "left_anti")
            )
            if snapshot_run
            else updates
        )

    def _sizes(self, dated_tweets: DataFrame) -> DataFrame:
        return materialize(
            dated_tweets.groupBy(*self.KEYS).agg(count("*").alias("n_rows"))
        )

    def _count(self, dated_tweets: DataFrame, period_sizes: DataFrame) -> DataFrame:
        """Count facets, repartitioning by period so deduplication and aggregation share one shuffle.

        Repartitioning is skipped, at the cost of a second shuffle, for periods that exceed the
        per-task row limit and for runs too small to give each core a task.
        """
        spark = dated_tweets.sparkSession
        total_rows, max_period_rows = (
            period_sizes.agg(F.sum("n_rows"), F.max("n_rows")).fillna(0).first()
        )
        target_rows = total_rows / (TASKS_PER_SHARE * get_shuffle_partitions(spark))
        rows_per_task = min(
            get_size_limit(spark, ROWS_PER_TASK), max(MIN_TASK_ROWS, target_rows)
        )
        n_tasks = math.ceil(total_rows / rows_per_task)
        if n_tasks < spark.sparkContext.defaultParallelism:
            return count_tweet_facets(dated_tweets, self.KEYS)
        if max_period_rows <= rows_per_task:
            return count_tweet_facets(
                dated_tweets.repartition(n_tasks, *self.KEYS), self.KEYS
            )

        # There are fewer skewed periods than tasks. Joining on their hash also matches null keys.
        period_hash = xxhash64(*self.KEYS).alias("_period")
        hashed_tweets = dated_tweets.select("*", period_hash)
        skewed_periods = period_sizes.filter(col("n_rows") > rows_per_task).select(
            period_hash
        )
        period_join = SkewAwareJoin.measure(hashed_tweets, skewed_periods, ["_period"])
        regular_tweets = period_join.join(
            hashed_tweets, skewed_periods, "left_anti"
        ).repartition(n_tasks, *self.KEYS)
        skewed_tweets = period_join.join(hashed_tweets, skewed_periods, "left_semi")
        return count_tweet_facets(regular_tweets, self.KEYS).unionByName(
            count_tweet_facets(skewed_tweets, self.KEYS)
        )


class Backfill:
    """Backfill facet counts per daily file in batches of days, tracking completed days in a ledger.

    A day is recorded in the ledger only after its facets are written. A restart skips completed
    days and rewrites all others, replacing any partial output from an earlier run.
    """

    KEYS = ("report", "file_day")

    def __init__(self, spark: SparkSession, target: str):
        schema = "report string, file_day date, facet string, item string, n bigint"
        self.spark = spark
        self.facets = PartitionedTable(
            spark, f"{target}/facets", schema, ["file_day"], order=["report", "facet"]
        )
        self._ledger = AppendOnlyTable(spark, f"{target}/ledger")

    def ledger(self) -> DataFrame:
        """Return input row and post counts, and the stored facet row count and total, per completed report and day."""
        if not self._ledger.numbers():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self._ledger.read().drop("commit")

    def run(
        self,
        tweets: DataFrame,
        first_day: datetime.date | None = None,
        last_day: datetime.date | None = None,
        days_per_step: int = DAYS_PER_BATCH,
    ) -> DataFrame:
        """Process all pending days in the date range (unbounded by default) and return the ledger."""
        days = tweets.select("file_day").distinct()
        if first_day:
            days = days.filter(col("file_day") >= first_day)
        if last_day:
            days = days.filter(col("file_day") <= last_day)
        if self._ledger.numbers():
            days = days.subtract(self.ledger().select("file_day").distinct())
        for batch in batched(
            sorted(row.file_day for row in days.collect()), days_per_step
        ):
            self._finish(tweets, batch)
        return self.ledger()

    def _finish(self, tweets: DataFrame, days: Sequence[datetime.date]) -> None:
        in_batch = col("file_day").isin(list(days))
        batch_tweets = tweets.filter(in_batch)
        keys = list(self.KEYS)
        # Every post has exactly one day, so the unfiltered day facet sums to the post count.
        is_frequent = col("n") >= MIN_COUNT
        is_day_facet = col("facet") == TWEETS_BY_DAY.name
        counts = materialize(
            count_tweet_facets(batch_tweets, keys, min_count=1).filter(
                is_frequent | is_day_facet
            )
        )
        self.facets.replace(
            counts.filter(is_frequent), counts.select("file_day").distinct()
        )

        input_counts = batch_tweets.groupBy(keys).agg(count("*").alias("n_rows"))
        post_counts = (
            counts.filter(is_day_facet).groupBy(keys).agg(F.sum("n").alias("n_posts"))
        )
        stored_facets = self.facets.read().filter(in_batch)
        output_counts = stored_facets.groupBy(keys).agg(
            count("*").alias("n_facet_rows"), F.sum("n").alias("n_total")
        )
        self._ledger.write(
            input_counts.join(post_counts, keys)
            .join(output_counts, keys, "left")
            .fillna(0),
            len(self._ledger.numbers()),
        )
        discard(counts)
