"""Publish tweet, news and keyword reports as HTML pages. All text from the archives is escaped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from facetwire.functions.formats import (
    NEWS_HTML,
    TWEET_HTML,
    escaped,
    file_name,
    render_template,
    folder_name,
)
from facetwire.jobs.news_report import NewsReports
from facetwire.jobs.tweet_report import TweetReports
from facetwire.operators.panels import keyword_panels, news_panels, tweet_panels
from facetwire.operators.periods import PERIOD_KEYS, with_report_names
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize
from facetwire.sinks.html_pages import LINK, ROWS_PER_PAGE, write_pages
from facetwire.sources.news_archive import NEWS_FIELDS

NEWS_PAGE = "{file_day}_web_news"
KEYWORD_TITLE = "Tweets and news on {word}"


def build_tweet_entries(listing: DataFrame) -> DataFrame:
    """Add the page entry columns `heading`, `order` and `html` to a tweet listing."""
    tweet_html = render_template(
        TWEET_HTML,
        **{field: escaped(field) for field in ("url", "screen_name", "text")},
    )
    return listing.withColumns(
        {
            "heading": lit("Tweets"),
            "order": col("id"),
            "html": render_template("<p>{line}</p>", line=tweet_html),
        }
    )


def build_news_entries(news: DataFrame) -> DataFrame:
    """Replace the news fields with the page entry columns `heading`, `order` and `html`."""
    news_html = render_template(
        NEWS_HTML, **{field: escaped(field) for field in NEWS_FIELDS}
    )
    is_web_link = col("link").rlike(r"\A\s*https?://")
    details_link = when(
        is_web_link, render_template(LINK, url=escaped("link"), label=lit("details"))
    )
    html = render_template(
        "<article>{entry}</article>", entry=concat_ws(" ", news_html, details_link)
    )
    return news.withColumns(
        {"heading": lit("News"), "order": col("source"), "html": html}
    ).drop(*NEWS_FIELDS)


def publish_tweet_pages(
    reports: TweetReports, site_dir: str, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Write a page such as `<site>/searches/bikes_2024-03.html` per request, and return the pages.

    Where requests would share a name, all but the first get their request_id appended.
    """
    report_type = substring_index("report", "/", 1)
    page_name = regexp_replace("page_name", r"\.html\z", "")
    stem = concat_ws("/", file_name(report_type), file_name(page_name))
    is_duplicate = col("request_id") > F.min("request_id").over(
        Window.partitionBy(lower(stem))
    )
    page_metadata = with_report_names(reports.requests).withColumn(
        "stem", concat_ws("~", stem, when(is_duplicate, col("request_id")))
    )
    panels = skew_aware_join(
        reports.panels,
        page_metadata.select("request_id", "stem", "title"),
        ["request_id"],
    )
    listing = skew_aware_join(
        reports.listing,
        page_metadata.filter("with_tweets").select(*PERIOD_KEYS, "stem", "title"),
        PERIOD_KEYS,
    )
    pages = write_pages(
        panels, tweet_panels(), build_tweet_entries(listing), site_dir, rows_per_page
    )
    return page_metadata.select("request_id", "stem").join(pages, "stem").drop("stem")


def publish_news_pages(
    reports: NewsReports, site_dir: str, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Write `<site_dir>/<yyyy-mm-dd>_web_news.html` for every day, and return the pages."""
    panels = reports.panels.withColumn("stem", render_template(NEWS_PAGE))
    page_metadata = panels.select("file_day", "stem", "title").distinct()
    entries = skew_aware_join(
        build_news_entries(reports.listed), page_metadata, ["file_day"]
    )
    pages = write_pages(panels, news_panels(), entries, site_dir, rows_per_page)
    return page_metadata.drop("title").join(pages, "stem").drop("stem")


def publish_keyword_pages(panels: DataFrame, site_dir: str) -> DataFrame:
    """Write a page per watch word, named after its partition in the keyword extract, and return the pages."""
    page_panels = materialize(
        panels.withColumns(
            {"stem": folder_name(col("word")), "title": render_template(KEYWORD_TITLE)}
        )
    )
    pages = write_pages(page_panels, keyword_panels(), None, site_dir)
    return (
        page_panels.select("word", "stem").distinct().join(pages, "stem").drop("stem")
    )
