"""Report jobs that run on the input tables.

Each job writes under `target` (by default, a new directory in the session's checkpoint directory)
and returns its main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics.keywords import build_keyword_reports
from facetwire.jobs.keyword_extract import write_keyword_extract
from facetwire.jobs.news_report import build_news_reports, write_news_reports
from facetwire.jobs.pages import (
    publish_keyword_pages,
    publish_news_pages,
    publish_tweet_pages,
)
from facetwire.jobs.period_stats import read_period_profiles, write_requested_stats
from facetwire.jobs.timeline_pages import publish_timeline_pages
from facetwire.jobs.tweet_report import (
    build_tweet_reports,
    write_timeline_reports,
    write_tweet_reports,
)
from facetwire.jobs.tweet_stats import read_profile_lines, write_profiles
from facetwire.scratch import new_scratch_path
from facetwire.sources.tables import read_table, read_tables


def tweet_report_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the facets, panels and listing for each requested tweet report."""
    tweets_df, requests_df = read_tables(spark, data_dir, "tweets", "report_requests")
    return write_tweet_reports(
        tweets_df, requests_df, target or new_scratch_path(spark, "tweet-reports")
    ).panels


def timeline_reports_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the monthly panels for each collected timeline."""
    tweets_df = read_table(spark, data_dir, "tweets")
    return write_timeline_reports(
        tweets_df, target or new_scratch_path(spark, "timeline-reports")
    )


def rss_report_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the facets, panels and listing for each daily news report."""
    lines_df = read_table(spark, data_dir, "rss_lines")
    return write_news_reports(
        lines_df, target or new_scratch_path(spark, "news-reports"), with_news=True
    ).panels


def keyword_extract_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the matching items and counts for each tracked keyword."""
    input_dfs = read_tables(spark, data_dir, "tweets", "rss_lines", "watch_words")
    return write_keyword_extract(
        *input_dfs, target or new_scratch_path(spark, "keywords")
    ).counts


def users_details_tsv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the latest profiles as TSV and read the lines back."""
    target = target or new_scratch_path(spark, "profiles")
    write_profiles(read_table(spark, data_dir, "tweets"), target)
    return read_profile_lines(spark, target)


def report_profiles_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the profiles and facet files for each requested report and period, and read the profiles back."""
    target = target or new_scratch_path(spark, "period-stats")
    write_requested_stats(
        *read_tables(spark, data_dir, "tweets", "report_requests"), target
    )
    return read_period_profiles(spark, target)


def timeline_html_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each timeline's monthly pages to `<target>/site` and return a summary of their sections."""
    target = target or new_scratch_path(spark, "timeline-pages")
    return publish_timeline_pages(
        read_table(spark, data_dir, "tweets"), target, f"{target}/site"
    ).sections


def report_html_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an HTML page for each requested tweet report."""
    reports = build_tweet_reports(
        *read_tables(spark, data_dir, "tweets", "report_requests")
    )
    return publish_tweet_pages(
        reports, target or new_scratch_path(spark, "tweet-pages")
    )


def news_html_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an HTML page for each daily news report."""
    reports = build_news_reports(
        read_table(spark, data_dir, "rss_lines"), with_news=True
    )
    return publish_news_pages(reports, target or new_scratch_path(spark, "news-pages"))


def keyword_html_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an HTML report page for each tracked keyword."""
    panels_df = build_keyword_reports(
        *read_tables(spark, data_dir, "tweets", "rss_lines", "watch_words")
    )
    return publish_keyword_pages(
        panels_df, target or new_scratch_path(spark, "keyword-pages")
    )
