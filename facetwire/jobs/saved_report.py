"""Build reports from statistics previously saved as text, without reading the raw archives.

A facet that is missing, is empty or has no valid lines produces an empty panel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, to_date

from facetwire.analytics.listings import news_listing, filter_news_with_title
from facetwire.functions.dates import day_period
from facetwire.functions.formats import TWEET_URL, render_template
from facetwire.jobs.news_report import REPORT_TITLE
from facetwire.jobs.pages import build_news_entries, build_tweet_entries
from facetwire.jobs.tweet_report import save_panels
from facetwire.jobs.tweet_stats import LISTED_FIELDS
from facetwire.operators.panels import (
    TOP_NEWS_ITEMS,
    TOP_TWEET_ITEMS,
    Panel,
    build_panels,
    news_panels,
    tweet_panels,
)
from facetwire.scratch import materialize
from facetwire.sinks.html_pages import write_pages
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sources.facet_files import (
    parse_facet_lines,
    read_daily_facet_lines,
    read_facet_lines,
    read_listing,
    parse_partition_day,
)
from facetwire.sources.lines import list_input_files, read_lines
from facetwire.sources.news_archive import NEWS_FIELDS


class SavedReport(NamedTuple):
    panels: DataFrame
    n_skipped_lines: int


def run_saved_report(
    spark: SparkSession, source: str, target: str, top: int | None = TOP_TWEET_ITEMS
) -> SavedReport:
    """Write the tweet panels for every report and period under `source` to `<target>/panels`."""
    lines = materialize(parse_facet_lines(read_facet_lines(spark, source)))
    is_valid = col("n").isNotNull()
    panels = build_panels(
        lines.filter(is_valid),
        lines.select("report", "period").distinct(),
        tweet_panels(top),
    )
    return SavedReport(
        save_panels(panels, "report", target), lines.filter(~is_valid).count()
    )


def run_saved_news_report(
    spark: SparkSession,
    source: str,
    target: str,
    title: str = REPORT_TITLE,
    top: int | None = TOP_NEWS_ITEMS,
    with_news: bool = False,
    day: str = "*",
) -> DataFrame:
    """Write and return panels from the news statistics output, for one day (yyyy-mm-dd) or all days.

    Overwrites those days' partitions in `<target>/panels` and their listing entries in
    `<target>/news`. `{period}` in the title is replaced with the day. Saved text is used verbatim.
    """
    partition_dir = f"file_day={day}"
    saved_days = (
        list_input_files(read_lines(spark, [f"{source}/*/{partition_dir}"]))
        .select(parse_partition_day())
        .distinct()
    )
    days = (
        saved_days
        if day == "*"
        else spark.range(1).select(to_date(lit(day)).alias("file_day"))
    )
    lines = read_daily_facet_lines(spark, f"{source}/facets/{partition_dir}")
    counts = materialize(parse_facet_lines(lines, empty_items=True).dropna(subset="n"))
    rendered_title = replace(lit(title), lit("{period}"), day_period("file_day")).alias(
        "title"
    )
    ranked = build_panels(counts, days, news_panels(top))
    panels = materialize(
        ranked.select("file_day", rendered_title, "panel", "rank", "item", "n")
    )

    news = read_listing(
        spark, f"{source}/news/{partition_dir}", NEWS_FIELDS, null=None
    ).filter(lit(with_news))
    for table_name, df in (("panels", panels), ("news", news_listing(news))):
        PartitionedTable(
            spark, f"{target}/{table_name}", df.schema, ["file_day"]
        ).replace(df, days)
    return panels


def publish_tweet_stats(
    spark: SparkSession,
    title: str,
    source: str,
    page_path: str,
    top: int | None = TOP_TWEET_ITEMS,
    with_tweets: bool = False,
) -> DataFrame:
    """Render the output of one tweet statistics run as an HTML file at `page_path`."""
    listing = read_listing(spark, f"{source}/tweets", LISTED_FIELDS).filter(
        lit(with_tweets)
    )
    entries = build_tweet_entries(
        listing.withColumns(
            {"id": col("id").try_cast("bigint"), "url": render_template(TWEET_URL)}
        )
    )
    return _publish(title, f"{source}/facets", tweet_panels(top), entries, page_path)


def publish_news_stats(
    spark: SparkSession,
    title: str,
    source: str,
    day: str,
    page_path: str,
    top: int | None = TOP_NEWS_ITEMS,
    with_news: bool = False,
) -> DataFrame:
    """Render one day (yyyy-mm-dd) of the news statistics output as an HTML file at `page_path`."""
    listing = read_listing(spark, f"{source}/news/file_day={day}", NEWS_FIELDS).filter(
        lit(with_news)
    )
    return _publish(
        title,
        f"{source}/facets/file_day={day}",
        news_panels(top),
        build_news_entries(filter_news_with_title(listing)),
        page_path,
    )


def _publish(
    title: str,
    facets_path: str,
    layout: list[Panel],
    entries: DataFrame,
    page_path: str,
) -> DataFrame:
    spark = entries.sparkSession
    site_dir, _, page_name = page_path.rpartition("/")
    page_columns = {"stem": lit(page_name.removesuffix(".html")), "title": lit(title)}
    counts = parse_facet_lines(
        read_facet_lines(spark, facets_path, required=False)
    ).dropna(subset="n")
    report = spark.range(1).withColumns(page_columns).drop("id")
    panels = build_panels(materialize(counts.withColumns(page_columns)), report, layout)
    return write_pages(
        panels, layout, entries.withColumns(page_columns), site_dir or "."
    )
