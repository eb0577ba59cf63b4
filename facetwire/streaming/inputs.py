"""Streaming file sources with explicit schemas. Files are processed oldest first."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamReader

from facetwire.sources import lines as files
from facetwire.sources.tables import SCHEMAS
from facetwire.sources.tweet_archive import with_report_and_day

FILES_PER_BATCH = 1000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest, which can skip copies that preserve their mtime.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files using the schema of the named library table."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path)
    )


def _read_line_stream(
    spark: SparkSession, path: str, day: datetime.date | None, files_per_batch: int
) -> DataFrame:
    pattern = (
        files.period_glob(path, *day.isoformat().split("-"))
        if day
        else f"{path}/*/*/[0-9]*"
    )
    return files.lines_with_file(
        _create_stream_reader(spark, files_per_batch).text(pattern, lineSep="\n")
    )


def read_tweet_archive_stream(
    spark: SparkSession,
    root: str,
    day: datetime.date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw lines from `<root>/<searches or timelines>/<name>/<yyyy>/<mm>/`, optionally for a single day."""
    return with_report_and_day(
        _read_line_stream(spark, f"{root}/*/*", day, files_per_batch), root
    )


def read_news_archive_stream(
    spark: SparkSession,
    root: str,
    day: datetime.date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw lines from `<root>/<yyyy>/<mm>/`, optionally for a single day."""
    return _read_line_stream(spark, root, day, files_per_batch).withColumn(
        "file_day", files.parse_file_day()
    )


def list_archived_days(spark: SparkSession, *roots: str) -> list[datetime.date]:
    """Return the days for which any of the archives has a file."""
    lines = files.read_lines(
        spark,
        [pattern for root in roots for pattern in files.archive_globs(spark, root)],
    )
    return (
        files.list_input_files(lines)
        .agg(collect_set(files.parse_file_day()))
        .first()[0]
    )
