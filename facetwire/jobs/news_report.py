"""Daily news reports. A run overwrites only the partitions for the days it processes.

<target>/facets/file_day=<yyyy-mm-dd>/   the four facet counts
<target>/panels/file_day=<yyyy-mm-dd>/   top languages, sources and categories, and the daily time series
<target>/news/file_day=<yyyy-mm-dd>/     HTML listing entries, if requested
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetwire.analytics.listings import news_listing, filter_news_with_title
from facetwire.functions.dates import day_period
from facetwire.functions.formats import render_template
from facetwire.operators.facets import count_news_facets
from facetwire.operators.panels import TOP_NEWS_ITEMS, build_panels, news_panels
from facetwire.scratch import materialize
from facetwire.session import run_concurrently
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sources.lines import filter_valid_lines
from facetwire.sources.news_archive import (
    distinct_file_days,
    deduplicate_daily_lines,
    parse_news_lines,
    read_news_lines,
)

REPORT_TITLE = "Web News {period}"


class NewsReports(NamedTuple):
    """Daily report data. `listed` holds the news items for the listing and is empty unless requested."""

    counts: DataFrame
    panels: DataFrame
    listed: DataFrame


def build_news_reports(
    lines: DataFrame, with_news: bool = False, top: int | None = TOP_NEWS_ITEMS
) -> NewsReports:
    """Build a report for each day with input lines or a source file, even if it has no valid lines."""
    news = filter_valid_lines(
        materialize(parse_news_lines(deduplicate_daily_lines(lines)))
    )
    counts = materialize(count_news_facets(news, ["file_day"]))
    panels = build_panels(counts, distinct_file_days(lines), news_panels(top)).select(
        "file_day",
        render_template(REPORT_TITLE, period=day_period("file_day")).alias("title"),
        "panel",
        "rank",
        "item",
        "n",
    )
    return NewsReports(
        counts, materialize(panels), filter_news_with_title(news).filter(lit(with_news))
    )


def write_news_reports(
    lines: DataFrame,
    target: str,
    with_news: bool = False,
    top: int | None = TOP_NEWS_ITEMS,
) -> NewsReports:
    """Build and write a report for each day with input lines or a source file."""
    reports = build_news_reports(lines, with_news, top)
    days = reports.panels.select("file_day").distinct()

    def write_table(table_name: str, df: DataFrame) -> None:
        PartitionedTable(
            df.sparkSession, f"{target}/{table_name}", df.schema, ["file_day"]
        ).replace(df, days)

    run_concurrently(
        lines.sparkSession,
        partial(write_table, "facets", reports.counts),
        partial(write_table, "panels", reports.panels),
        partial(write_table, "news", news_listing(reports.listed)),
    )
    return reports


def run_news_report(
    spark: SparkSession,
    archive: str,
    target: str,
    year: str,
    month: str,
    day: str,
    with_news: bool = False,
    top: int | None = TOP_NEWS_ITEMS,
) -> NewsReports:
    """Write the report for one day of the raw archive, or for each day of the month if `day` is *."""
    return write_news_reports(
        read_news_lines(spark, archive, (year, month, day)), target, with_news, top
    )
