"""Facet counts: how often each hashtag, word, author and so on occurs.

All facets are counted in one pass and one shuffle. Map-side partial aggregation keeps dominant
items or reports from causing skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
)

from facetwire.functions.dates import utc_day
from facetwire.functions.text import app_name, words
from facetwire.operators.posts import deduplicate_posts

MIN_COUNT = 2
MIN_LENGTH = 3


def _as_singleton_array(column: str) -> Column:
    return array(col(column).cast("string"))


def _entity_field_extractor(field: str) -> Callable[[str], Column]:
    return lambda entities: col(entities)[field]


@dataclass(frozen=True)
class Facet:
    """A facet whose `items` extracts an array from `column`. If `min_length` is None, nulls are counted too."""

    name: str
    column: str
    items: Callable[[str], Column] = _as_singleton_array
    min_length: int | None = MIN_LENGTH
    lower_case: bool = False


TWEETS_BY_DAY = Facet(
    "tweets_by_day", "created_at", lambda time: array(utc_day(time).cast("string"))
)
HASHTAGS = Facet(
    "hashtags", "hashtag_entities", _entity_field_extractor("text"), lower_case=True
)
LANGS = Facet("langs", "lang", min_length=2)
REPLY_TO_USER = Facet("reply_to_user", "in_reply_to_screen_name")
SOURCES = Facet("sources", "source", lambda source: array(app_name(source)))
WORDS = Facet("words", "text", words)
USERS = Facet("users", "screen_name")
MENTIONS = Facet(
    "users_mentions", "user_mention_entities", _entity_field_extractor("screen_name")
)
MEDIA = Facet("media", "media_entities", _entity_field_extractor("media_url_https"))

TWEET_FACETS = (
    TWEETS_BY_DAY,
    HASHTAGS,
    LANGS,
    REPLY_TO_USER,
    SOURCES,
    WORDS,
    USERS,
    MENTIONS,
    MEDIA,
)

NEWS_FACETS = (
    Facet("language", "language", min_length=None),
    Facet("source", "source", min_length=None),
    Facet("category", "category", min_length=None),
    Facet("pubDate", "pub_date", min_length=None),
)

KEYWORD_FACETS = (WORDS, Facet("days", "day"), Facet("sources", "source"))


def explode_facet_items(
    df: DataFrame, facets: Sequence[Facet], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one (keys, `facet`, `item`) row per item occurrence that meets the facet's minimum length."""
    facet_structs = array(
        *(
            struct(lit(f.name).alias("facet"), f.items(f.column).alias("items"))
            for f in facets
        )
    )
    occurrences = df.select(*keys, inline(facet_structs)).select(
        *keys, "facet", explode("items").alias("item")
    )

    item = col("item")
    meets_min_length = lit(True)
    lowercase_facets = [f.name for f in facets if f.lower_case]
    if lowercase_facets:
        item = when(col("facet").isin(lowercase_facets), lower(item)).otherwise(item)
    for length in sorted({f.min_length for f in facets} - {None}):
        limit_applies = col("facet").isin(
            [f.name for f in facets if f.min_length == length]
        )
        meets_min_length &= (F.length("item") >= length) | ~limit_applies
    return occurrences.withColumn("item", item).filter(meets_min_length)


def count_facets(
    df: DataFrame,
    facets: Sequence[Facet],
    keys: Sequence[str] = (),
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Count occurrences as `n` by keys, facet and item, keeping counts of at least `min_count`."""
    counts = (
        explode_facet_items(df, facets, keys)
        .groupBy(*keys, "facet", "item")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def count_tweet_facets(
    tweets: DataFrame,
    keys: Sequence[str] = (),
    facets: Sequence[Facet] = TWEET_FACETS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Count facets grouped by `keys`, deduplicating posts within each group."""
    posts = deduplicate_posts(tweets, *keys, columns={facet.column for facet in facets})
    return count_facets(posts, facets, keys, min_count)


def count_news_facets(news: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count news by language, source, category and publication day; every record counts in all four facets."""
    return count_facets(news, NEWS_FACETS, keys, min_count=1)
