"""Generate the monthly HTML pages for all collected timelines in a single run.

    <site>/timelines/<account>/<yyyy>/<mm>/<account>_<yyyy-mm>.html
    <target>/    facets and profiles for each page, in the `period_stats` layout

A run overwrites pages and statistics only for the accounts and months present in its input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from facetwire.analytics.listings import build_tweet_listing
from facetwire.functions.dates import month_period
from facetwire.functions.formats import file_name, render_template
from facetwire.jobs.pages import build_tweet_entries
from facetwire.jobs.period_stats import KEYS, write_period_stats
from facetwire.jobs.tweet_report import read_timelines
from facetwire.operators.panels import PICTURES, build_panels, tweet_panels
from facetwire.operators.periods import PAGE_NAME, REPORT_TITLE, hyphenate_period
from facetwire.scratch import materialize
from facetwire.sinks.html_pages import write_pages
from facetwire.sources.tables import TIMELINES

PATH_STEM_TEMPLATE = TIMELINES + "{name}/{period}/{name}_{month}"
MAIL_SUBJECT = "timelines_{account}"


class TimelinePages(NamedTuple):
    """The written `pages`, each with its email `subject`, and a summary of their `sections`."""

    pages: DataFrame
    sections: DataFrame


def run_timeline_pages(
    spark: SparkSession,
    archive: str,
    target: str,
    site: str,
    year: str = "*",
    month: str = "*",
    top: int | None = None,
    with_tweets: bool = False,
) -> TimelinePages:
    """Publish pages for every timeline in the raw archive, for one month or all months (the default)."""
    return publish_timeline_pages(
        read_timelines(spark, archive, target, year, month),
        target,
        site,
        top,
        with_tweets,
    )


def publish_timeline_pages(
    tweets: DataFrame,
    target: str,
    site: str,
    top: int | None = None,
    with_tweets: bool = False,
) -> TimelinePages:
    """Publish a page for each timeline and month in `tweets`."""
    timelines = tweets.filter(col("report").startswith(TIMELINES)).withColumn(
        "period", month_period("file_day")
    )
    listing_tweets = timelines.filter(lit(with_tweets))
    periods = materialize(timelines.select(*KEYS).distinct())
    counts = write_period_stats(timelines, listing_tweets, periods, target)

    panels = _with_page_metadata(
        materialize(build_panels(counts, periods, tweet_panels(top)))
    )
    entries = (
        _with_page_metadata(
            build_tweet_entries(build_tweet_listing(listing_tweets, *KEYS))
        )
        if with_tweets
        else None
    )
    pages = write_pages(panels, tweet_panels(), entries, site)
    subjects = _with_page_metadata(periods).select(
        "stem", render_template(MAIL_SUBJECT).alias("subject")
    )
    return TimelinePages(
        pages.join(subjects, "stem").drop("stem"), _summarize_sections(panels)
    )


def _with_page_metadata(df: DataFrame) -> DataFrame:
    account = substr("report", lit(len(TIMELINES) + 1))
    month = hyphenate_period(col("period"))
    return df.withColumns(
        {
            "account": account,
            "page_name": render_template(
                PAGE_NAME, name=substring_index("report", "/", -1), period=month
            ),
            "title": render_template(REPORT_TITLE),
            "stem": render_template(
                PATH_STEM_TEMPLATE, name=file_name(account), month=month
            ),
        }
    )


def _summarize_sections(panels: DataFrame) -> DataFrame:
    """Return the entry count, total and first item per page and section. Each picture adds 1 to the total."""
    item_count = when((col("panel") == PICTURES.title) & isnotnull("n"), 1).otherwise(
        zeroifnull("n")
    )
    return panels.groupBy(
        "account", "period", "page_name", "title", col("panel").alias("section")
    ).agg(
        count("n").alias("n_entries"),
        F.sum(item_count).alias("n_total"),
        F.min(when(col("rank") == 1, col("item"))).alias("first_item"),
    )
