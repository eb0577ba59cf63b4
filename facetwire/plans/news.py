"""Queries on the news archive, and on watched keywords across news and tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics import keywords, listings, news
from facetwire.operators import keywords as matching
from facetwire.sources.news_archive import daily_news
from facetwire.sources.tables import read_table, read_tables

KEYWORD_INPUTS = ("tweets", "rss_lines", "watch_words")


def news_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's news items as HTML for a report listing."""
    return listings.news_listing(daily_news(read_table(spark, data_dir, "rss_lines")))


def rss_month_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts for the four news facets."""
    return news.count_monthly_facets(read_table(spark, data_dir, "rss_lines"))


def news_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per article, with its latest version."""
    return news.get_latest_articles(read_table(spark, data_dir, "rss_lines"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's volume, data quality issues, ingestion delay and days since its last item."""
    return news.feed_health(read_table(spark, data_dir, "rss_lines"))


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines published by multiple feeds."""
    return news.find_syndicated_headlines(read_table(spark, data_dir, "rss_lines"))


def news_shared_in_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets that link to each article."""
    return news.count_article_shares(
        *read_tables(spark, data_dir, "tweets", "rss_lines")
    )


def keyword_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweets and news items that match each watched keyword."""
    return matching.match_keyword_items(*read_tables(spark, data_dir, *KEYWORD_INPUTS))


def keyword_report_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report panels for each watched keyword."""
    return keywords.build_keyword_reports(
        *read_tables(spark, data_dir, *KEYWORD_INPUTS)
    )


def keyword_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched keyword's daily share of tweets and news."""
    return keywords.share_of_voice(*read_tables(spark, data_dir, *KEYWORD_INPUTS))


def keyword_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between news and tweet volume for each watched keyword."""
    return keywords.lead_lag_correlation(*read_tables(spark, data_dir, *KEYWORD_INPUTS))


def keyword_associated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that co-occur with each watched keyword more often than expected."""
    return keywords.associated_words(*read_tables(spark, data_dir, *KEYWORD_INPUTS))
