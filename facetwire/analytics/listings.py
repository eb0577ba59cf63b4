"""Tweet, news and media listings displayed below the report panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, size, when, xxhash64

from facetwire.functions.formats import (
    MEDIA_HTML,
    NEWS_HTML,
    NEWS_LINK_HTML,
    TWEET_HTML,
    TWEET_URL,
    render_template,
    string_or_empty,
)
from facetwire.functions.text import clean_text
from facetwire.operators.facets import MEDIA, count_tweet_facets
from facetwire.operators.panels import TOP_PICTURES
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize
from facetwire.sources.news_archive import NEWS_FIELDS


def build_tweet_listing(tweets: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct tweets per combination of `keys`, with their cleaned text, URL and unescaped HTML."""
    distinct_tweets = tweets.select(
        *keys, "id", "author.screen_name", "text"
    ).distinct()
    return distinct_tweets.withColumns(
        {"text": clean_text("text"), "url": render_template(TWEET_URL)}
    ).withColumn("html", render_template(TWEET_HTML))


def filter_news_with_title(news: DataFrame) -> DataFrame:
    """Keep the news items eligible for listing: those whose title is neither null nor empty."""
    return news.filter(col("title") != "")


def news_listing(news: DataFrame) -> DataFrame:
    """Render each news item that has a title as unescaped HTML, appending its link if present."""
    entry_html = render_template(
        NEWS_HTML, **{field: string_or_empty(field) for field in NEWS_FIELDS}
    )
    link_html = when(col("link") != "", render_template(NEWS_LINK_HTML)).otherwise("")
    return filter_news_with_title(news).select(
        "file_day", concat(entry_html, link_html).alias("html")
    )


def build_media_listing(tweets: DataFrame, top: int = TOP_PICTURES) -> DataFrame:
    """Render each report's most shared images as HTML."""
    counts = count_tweet_facets(
        tweets.filter(size("media_entities") > 0), ["report"], [MEDIA]
    )
    top_media = top_k(counts, ["report"], count_desc_order(), top).withColumnRenamed(
        "item", "url"
    )
    return top_media.select(
        "report", "rank", "url", "n", render_template(MEDIA_HTML).alias("html")
    )


def sample_tweet_listing(
    tweets: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each report's tweets, for listings too long to read in full.

    The ids with the lowest hashes are selected, so the sample is independent of row order and of
    how often a tweet was fetched. Text is joined back only for the sampled ids.
    """
    ids = tweets.select("report", "id").distinct()
    population_sizes = ids.groupBy("report").agg(count("*").alias("population"))
    sampled_ids = top_k(
        ids, ["report"], [xxhash64(lit(seed), "report", "id"), "id"], sample_size
    )
    sample = materialize(sampled_ids.drop("rank").join(population_sizes, "report"))
    return (
        skew_aware_join(tweets.select("report", "id", "text"), sample, ["report", "id"])
        .groupBy("report", "id", "population")
        .agg(clean_text(F.min("text")).alias("text"))
        .select("report", "id", "text", "population")
    )
