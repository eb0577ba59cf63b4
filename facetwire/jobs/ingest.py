"""Ingest the raw archives into typed Parquet tables. Reloading a file replaces its rows.

Tables are partitioned by day. Each day's tweets are hashed by report into a few buckets, so loading
one report's file rewrites only its bucket. Buckets are sorted by report, so a report filter can
skip row groups without needing a directory and a small file for every timeline and day.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from facetwire.scratch import discard, materialize
from facetwire.session import run_concurrently
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sinks.quarantine import set_aside
from facetwire.sources.lines import list_input_files, filter_valid_lines
from facetwire.sources.news_archive import (
    NEWS_FIELDS,
    distinct_file_days,
    deduplicate_daily_lines,
    parse_news_lines,
    read_news_lines,
)
from facetwire.sources.tables import BUCKET, SCHEMAS
from facetwire.sources.tweet_archive import (
    parse_tweet_lines,
    read_tweet_lines,
    with_report_and_day,
)

# Part of the on-disk layout, so it must not change for existing tables.
REPORT_BUCKETS = 8


class IngestResult(NamedTuple):
    table: DataFrame
    n_bad_lines: int


def ingest_tweets(
    spark: SparkSession,
    archive: str,
    target: str,
    periods: Iterable[tuple[str, str, str, str]] | None = None,
    view_name: str = "archived_tweets",
) -> IngestResult:
    """Load the whole archive, or some (report, yyyy, mm, dd or *), into `<target>/tweets.parquet`.

    The table is returned and can be queried in SQL as `view`.
    """
    lines = read_tweet_lines(spark, archive, periods)
    parsed = _with_report_bucket(parse_tweet_lines(lines))
    partitions = _get_tweet_partitions(lines, archive)
    return _load_table(
        parsed,
        partitions,
        _bucketed_table(spark, target, "tweets"),
        f"{target}/bad_tweet_lines",
        view_name,
    )


def ingest_news(
    spark: SparkSession,
    archive: str,
    target: str,
    period: tuple[str, str, str] | None = None,
    view_name: str = "archived_news",
) -> IngestResult:
    """Load the whole archive, or one (yyyy, mm, dd or *) period, into `<target>/news.parquet`.

    Returns the table and registers it as the temporary view `view_name`.
    """
    lines = read_news_lines(spark, archive, period)
    parsed = parse_news_lines(deduplicate_daily_lines(lines))
    schema = parsed.select("file_day", *NEWS_FIELDS).schema
    table = PartitionedTable(spark, f"{target}/news.parquet", schema, ["file_day"])
    return _load_table(
        parsed, distinct_file_days(lines), table, f"{target}/bad_news_lines", view_name
    )


def ingest_tweet_lines(spark: SparkSession, archive: str, target: str) -> None:
    """Load the raw lines into the `tweet_lines` table, used by audits."""
    lines = read_tweet_lines(spark, archive)
    _bucketed_table(spark, target, "tweet_lines").replace(
        _with_report_bucket(lines), _get_tweet_partitions(lines, archive)
    )


def ingest_news_lines(spark: SparkSession, archive: str, target: str) -> None:
    """Load the raw lines into the `rss_lines` table, used by audits and keyword searches."""
    lines = read_news_lines(spark, archive)
    table = PartitionedTable(
        spark, f"{target}/rss_lines.parquet", SCHEMAS["rss_lines"], ["file_day"]
    )
    table.replace(lines, distinct_file_days(lines))


def _with_report_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET, pmod(F.hash("report"), lit(REPORT_BUCKETS)))


def _bucketed_table(
    spark: SparkSession, target: str, table_name: str
) -> PartitionedTable:
    schema = f"{SCHEMAS[table_name]}, {BUCKET} int"
    return PartitionedTable(
        spark,
        f"{target}/{table_name}.parquet",
        schema,
        ["file_day", BUCKET],
        order=["report"],
    )


def _get_tweet_partitions(lines: DataFrame, archive: str) -> DataFrame:
    return (
        _with_report_bucket(with_report_and_day(list_input_files(lines), archive))
        .drop("file")
        .distinct()
    )


def _load_table(
    parsed: DataFrame,
    partitions: DataFrame,
    table: PartitionedTable,
    quarantine_path: str,
    view_name: str,
) -> IngestResult:
    materialized = materialize(parsed)
    n_bad_lines, _ = run_concurrently(
        table.spark,
        partial(set_aside, materialized, quarantine_path, partitions.drop(BUCKET)),
        partial(table.replace, filter_valid_lines(materialized), partitions),
    )
    discard(materialized)
    df = table.read().drop(BUCKET)
    df.createOrReplaceTempView(view_name)
    return IngestResult(df, n_bad_lines)
