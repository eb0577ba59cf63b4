"""Approximate and machine learning queries.

Queries that persist sketches or a model write under `target`, which defaults to a new subdirectory
of the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetwire.analytics import sketches
from facetwire.models import (
    communities,
    expansion,
    forecast,
    news_text,
    segments,
    stories,
    suggestions,
)
from facetwire.scratch import new_scratch_path
from facetwire.sources.tables import read_table, read_tables

HELD_OUT_DAYS = 14


def approx_authors_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct author counts by report and period from stored daily sketches."""
    tweets = read_table(spark, data_dir, "tweets")
    return sketches.roll_up_author_sketches(
        sketches.write_author_sketches(
            tweets, target or new_scratch_path(spark, "authors")
        )
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's frequent words without counting the whole vocabulary."""
    return sketches.estimate_frequent_words(read_table(spark, data_dir, "tweets"))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles for each report's tweets."""
    return sketches.follower_quantiles(read_table(spark, data_dir, "tweets"))


def approx_keyword_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of watched keywords."""
    return sketches.keyword_audience_overlap(
        *read_tables(spark, data_dir, "tweets", "watch_words")
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related hashtags."""
    return communities.detect_hashtag_communities(read_table(spark, data_dir, "tweets"))


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new hashtags for each author, holding out the last two weeks from training."""
    tweets = read_table(spark, data_dir, "tweets")
    return suggestions.suggest_hashtags(
        suggestions.exclude_holdout_days(tweets, HELD_OUT_DAYS)
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by audience and activity."""
    return segments.segment_authors(read_table(spark, data_dir, "tweets"))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volume for each report's last week, training on earlier days."""
    return forecast.forecast_volume(read_table(spark, data_dir, "tweets"))


def news_category_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a category for every article, including those not labeled by their feed."""
    lines = read_table(spark, data_dir, "rss_lines")
    return news_text.train_category_model(
        lines, target or new_scratch_path(spark, "categories")
    ).predictions


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover ten topics in the news archive and assign each article its dominant topic."""
    return news_text.discover_topics(read_table(spark, data_dir, "rss_lines"))


def watch_word_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that appear in similar contexts to each watched keyword."""
    return expansion.find_similar_words(
        *read_tables(spark, data_dir, "tweets", "rss_lines", "watch_words")
    )


def news_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles and tweets into stories, with each story's time span and reach."""
    return stories.with_story_stats(
        stories.build_story_members(
            *read_tables(spark, data_dir, "tweets", "rss_lines")
        )
    )
