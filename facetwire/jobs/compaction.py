"""Compact the small daily files of the raw archives into a few large files per month.

    <target>/archive=<tweets or rss>/month=<yyyy-mm>/   compressed Parquet, sorted by report and day

All lines are preserved verbatim, including empty, duplicate and malformed ones. The source is never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    date_format,
    lit,
    octet_length,
)

from facetwire.scratch import discard, materialize
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sources import lines as files
from facetwire.sources.tweet_archive import with_report_and_day

TWEETS, NEWS = "tweets", "rss"
SCHEMA = "archive string, month string, report string, file_day date, line string"
FILE_KEYS = ("archive", "report", "file_day")
UNDATED = "undated"


class CompactionMismatchError(RuntimeError):
    """The compacted table does not match its source files."""


class CompactedArchives:
    """Raw lines partitioned by archive and month. Files with no date in their path go to the `UNDATED` partition."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.table = PartitionedTable(
            spark, target, SCHEMA, ["archive", "month"], order=["report", "file_day"]
        )

    def pack(
        self, tweet_source: str, news_source: str, month: str | None = None
    ) -> DataFrame:
        """Overwrite one month (yyyy-mm), or all months with files, and validate against a separate source scan.

        Returns `n_lines`, `n_bytes` and `checksum` (the sum of the lines' CRC-32 values) per daily file.
        """
        tweet_lines = self._lines(tweet_source, "*/*/", month)
        news_lines = self._lines(news_source, "", month)

        def union_with_partition_columns(
            tweets: DataFrame, news: DataFrame
        ) -> DataFrame:
            tweet_rows = with_report_and_day(tweets, tweet_source).withColumn(
                "archive", lit(TWEETS)
            )
            news_rows = news.withColumns(
                {
                    "report": lit(""),
                    "file_day": files.parse_file_day(),
                    "archive": lit(NEWS),
                }
            )
            return tweet_rows.unionByName(news_rows).withColumn(
                "month", _month_partition()
            )

        lines = union_with_partition_columns(tweet_lines, news_lines)
        partitions = (
            union_with_partition_columns(
                files.list_input_files(tweet_lines), files.list_input_files(news_lines)
            )
            .select("archive", "month")
            .distinct()
        )
        # Compute source checksums first, since their row counts also show which months need multiple write tasks.
        expected = materialize(_compute_file_checksums(lines))
        self.table.replace(
            lines,
            partitions,
            counts=expected.withColumns(
                {"month": _month_partition(), "n_rows": col("n_lines")}
            ),
        )

        actual = materialize(
            _compute_file_checksums(
                self.table.read().join(
                    broadcast(partitions), partitions.columns, "left_semi"
                )
            )
        )
        checksums = actual.union(expected)
        mismatch = (
            checksums.groupBy(*checksums.columns)
            .count()
            .filter(col("count") != 2)
            .first()
        )
        discard(expected)
        if mismatch:
            raise CompactionMismatchError(
                f"the store differs from {' '.join(str(mismatch[key]) for key in FILE_KEYS)}"
            )
        return actual

    def read(self, archive: str, period: str, report: str = "") -> DataFrame:
        """Return `line`, `report` and `file_day` for a report's month (yyyy-mm) or day (yyyy-mm-dd)."""
        predicate = (
            (col("archive") == archive)
            & (col("month") == period[:7])
            & (col("report") == report)
        )
        df = self.table.read().filter(predicate).select("line", "report", "file_day")
        return df.filter(col("file_day") == period) if len(period) > 7 else df

    def _lines(self, source: str, report_glob: str, month: str | None) -> DataFrame:
        all_patterns = files.archive_globs(self.spark, source)
        patterns = (
            [f"{source}/{report_glob}{month.replace('-', '/')}"]
            if month
            else all_patterns
        )
        return files.read_lines(self.spark, patterns, deal_out=False)


def _month_partition() -> Column:
    return coalesce(date_format("file_day", "yyyy-MM"), lit(UNDATED))


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEYS).agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("line")).alias("n_bytes"),
        F.sum(crc32(col("line").cast("binary"))).alias("checksum"),
    )
