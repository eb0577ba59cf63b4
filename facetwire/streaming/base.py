"""Shared streaming utilities: query lifecycle, deduplication and late data handling."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from facetwire import folders
from facetwire.functions.dates import utc_day

MAX_DELAY_DAYS = 2


class OutOfOrderError(RuntimeError):
    """Raised when files arrive so far out of date order that the watermark drops rows."""


class StreamingJob:
    """Base streaming job. Runs until stopped if given a trigger `interval` (e.g. "5 minutes"), else until caught up."""

    # Whether the job evicts state for old days and therefore requires files in date order.
    needs_day_order = False

    def __init__(self, spark: SparkSession, target: str, interval: str | None = None):
        self.spark = spark
        self.target = target
        self.interval = interval

    def catch_up(
        self,
        days: Iterable[datetime.date],
        get_streams: Callable[[datetime.date], Sequence[DataFrame]],
    ) -> None:
        """Backfill one day at a time in date order, regardless of the order the files were written in.

        A later call resumes from the last day started, since it may have received more files.
        """
        marker_dir = f"{self.target}/progress/days"
        last_day = max(
            (
                path[-10:]
                for path in folders.matches(
                    self.spark, f"{folders.escape_glob(marker_dir)}/*"
                )
            ),
            default="",
        )
        backfill_job = type(self)(self.spark, self.target)
        for day in sorted(day for day in set(days) if day.isoformat() >= last_day):
            file_system, marker = folders.resolve_hadoop_path(
                self.spark, f"{marker_dir}/{day}"
            )
            file_system.createNewFile(marker)
            await_queries(backfill_job.start(*get_streams(day)))

    def _for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            "results",
        )

    def set_aside(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append rows to the Parquet table `<target>/<name>` with exactly-once semantics."""
        return self._start(
            stream.writeStream.format("parquet").option(
                "path", f"{self.target}/{name}"
            ),
            name,
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.target}/progress/{name}")
            .trigger(**trigger)
            .start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails or its watermark drops rows, stop them all and raise."""
    try:
        all_terminated = False
        while not all_terminated:
            all_terminated = all([query.awaitTermination(1) for query in queries])
            state_operators = (
                op
                for query in queries
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            if dropped_count := sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                raise OutOfOrderError(
                    f"{dropped_count} row(s) came after their day was closed; start anew to count them"
                )
    finally:
        for query in queries:
            query.stop()


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys` within each Arrow batch, before any shuffle.

    Streaming operators do no map-side combine, so without this every duplicate of a frequently
    fetched tweet would be shuffled to the same task.
    """
    key_names = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_names)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("row", "min")])
            yield pc.take(batch, first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`. State is retained indefinitely unless a key column has a watermark."""
    return deduplicate_locally(stream, keys).dropDuplicates(list(keys))


def _delay_days() -> Column:
    return datediff("file_day", utc_day("created_at"))


def too_late(tweets: DataFrame) -> DataFrame:
    return tweets.filter(_delay_days() > MAX_DELAY_DAYS)


def drop_late_tweets(tweets: DataFrame) -> DataFrame:
    """Drop tweets more than `MAX_DELAY_DAYS` late and add a watermarked event-time column `at`.

    Files are read in file_day order, so each remaining row is less than `MAX_DELAY_DAYS` + 1 days
    older than any earlier row and is never dropped by the watermark. Rows dated after their own
    file_day are also kept, but must not advance the watermark.
    """
    with_event_time = tweets.withColumn("at", timestamp_millis("created_at"))
    watermarked = with_event_time.filter(
        _delay_days().between(0, MAX_DELAY_DAYS)
    ).withWatermark("at", f"{MAX_DELAY_DAYS + 1} days")
    return watermarked.union(with_event_time.filter(_delay_days() < 0))
