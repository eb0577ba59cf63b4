"""Case-insensitive matching of watch words in tweets and news.

For tweets, words support SQL LIKE wildcards: % matches any sequence of characters and _ matches one.
Raw news lines are matched literally, including markup and links, so only matching lines need parsing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_if,
    explode,
    left,
    length,
    like,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from facetwire.functions.dates import utc_day
from facetwire.functions.formats import TWEET_URL, render_template, string_or_empty
from facetwire.functions.text import clean_text, digest
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize
from facetwire.session import INLINE_VALUES, get_size_limit
from facetwire.sources.lines import filter_valid_lines
from facetwire.sources.news_archive import parse_news_lines
from facetwire.sources.tables import SCHEMAS

# Field values and templates used in published items.
TWEET, RSS = "tweet", "rss"
NO_DATE = "no date"
TWEET_SOURCE = "twitter/{screen_name}"
NEWS_TEXT = "{title}: {description}"

ITEM_COLUMNS = ("origin", "day", "source", "link", "text")
TWEET_KEY_COLUMNS = ("created_at", "screen_name", "id", "text")
WILDCARD = "[%_]"
ANCHOR_LENGTH = 6


def create_watch_words_df(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """Create a DataFrame of watch words."""
    return spark.createDataFrame([(word,) for word in words], SCHEMAS["watch_words"])


def _contains_word(word: Column, wildcards: bool) -> Column:
    """Return a predicate that checks whether the uppercased text in `_upper` contains `word`."""
    if not wildcards:
        return contains("_upper", upper(word))
    escaped_word = replace(upper(word), lit("\\"), lit("\\\\"))
    return like("_upper", concat(lit("%"), escaped_word, lit("%")))


def _contains_literal_word(word: str, wildcards: bool) -> Column:
    """Return a match predicate for a constant word, checking its literal fragments in `_bytes` first for speed."""
    fragments = re.split(WILDCARD, word) if wildcards else [word]
    has_fragments = reduce(
        and_,
        (
            contains("_bytes", upper(lit(fragment)).cast("binary"))
            for fragment in fragments
        ),
    )
    return (
        has_fragments
        if len(fragments) == 1
        else has_fragments & _contains_word(lit(word), wildcards)
    )


class WatchList:
    """Deduplicated watch words, with a matching strategy chosen by list size.

    A short list is inlined as one expression evaluated during the scan. A long list is joined to
    the texts on a short literal substring of each word, and only those candidates are verified.
    """

    def __init__(self, watch_words: DataFrame):
        self.words = watch_words.select("word").distinct()
        inline_limit = get_size_limit(watch_words.sparkSession, INLINE_VALUES)
        self._listed = sorted(row.word for row in self.words.take(inline_limit + 1))
        self.is_inline = len(self._listed) <= inline_limit

    def with_matches(self, df: DataFrame, text: str, wildcards: bool) -> DataFrame:
        """Add `words`, a sorted and possibly empty array of the watch words found in each row's text."""
        if not self.is_inline:
            return self._joined_matches(df, text, wildcards)
        normalised_df = df.withColumn("_upper", upper(text)).withColumn(
            "_bytes", col("_upper").cast("binary")
        )
        matches = array(
            *(
                when(_contains_literal_word(word, wildcards), word)
                for word in self._listed
            )
        )
        # Unlike array_compact, array_except keeps the entire search in whole-stage codegen.
        matched_words = array_except(
            matches.cast("array<string>"), array(lit(None).cast("string"))
        )
        return with_column_evaluated_once(normalised_df, "words", matched_words).drop(
            "_upper", "_bytes"
        )

    def mentioning(self, df: DataFrame, text: str, wildcards: bool) -> DataFrame:
        """Return rows that match at least one watch word, with the matches in `words`."""
        return self.with_matches(df, text, wildcards).filter(size("words") > 0)

    def matching(self, df: DataFrame, text: str, wildcards: bool) -> DataFrame:
        """Return distinct matching rows, deduplicating after an inline search or before a join."""
        if self.is_inline:
            return self.mentioning(df, text, wildcards).distinct()
        return self.mentioning(df.distinct(), text, wildcards)

    def _joined_matches(self, df: DataFrame, text: str, wildcards: bool) -> DataFrame:
        fragments = (
            split(upper("word"), WILDCARD) if wildcards else array(upper("word"))
        )
        longest_fragment = array_max(
            transform(fragments, lambda x: struct(length(x), x.alias("piece")))
        )["piece"]
        anchors = materialize(
            self.words.withColumn("anchor", left(longest_fragment, lit(ANCHOR_LENGTH)))
        )
        anchor_lengths = anchors.agg(collect_set(length("anchor"))).first()[0]

        keyed_df = df.withColumn("_text", digest(text))
        texts = materialize(
            keyed_df.select("_text", upper(text).alias("_upper")).distinct()
        )
        # A lookahead matches at every position, which yields all overlapping character n-grams.
        substrings = (
            regexp_extract_all("_upper", lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in anchor_lengths
        )
        ngrams = texts.select(
            "_text", explode(array_distinct(concat(*substrings))).alias("anchor")
        )
        candidates = (
            skew_aware_join(ngrams, anchors, ["anchor"])
            .groupBy("_text")
            .agg(collect_set("word").alias("words"))
        )
        matched_words = F.filter("words", lambda word: _contains_word(word, wildcards))
        matches = materialize(
            texts.join(candidates, "_text").select(
                "_text", sort_array(matched_words).alias("words")
            )
        )
        joined_df = skew_aware_join(keyed_df, matches, ["_text"], "left")
        return joined_df.select(*df.columns, coalesce("words", array()).alias("words"))


def select_tweet_keys(tweets: DataFrame) -> DataFrame:
    """Select the key columns that identify a tweet item, dropping rows with null text."""
    flattened_df = tweets.withColumn("screen_name", col("author.screen_name"))
    return flattened_df.select(*TWEET_KEY_COLUMNS).filter(col("text").isNotNull())


def parse_news_with_key(news_lines: DataFrame) -> DataFrame:
    """Parse news lines, adding a hash of each raw line as its `key`."""
    return parse_news_lines(news_lines.withColumn("key", digest("line")))


def union_as_items(tweets: DataFrame, parsed_news: DataFrame) -> DataFrame:
    """Union tweet keys and parsed news lines, each with its matched `words`, into a common schema.

    `key` distinguishes items that differed before text cleaning.
    """
    tweet_items = tweets.select(
        digest(*TWEET_KEY_COLUMNS).alias("key"),
        "words",
        lit(TWEET).alias("origin"),
        utc_day("created_at").cast("string").alias("day"),
        render_template(TWEET_SOURCE).alias("source"),
        render_template(TWEET_URL).alias("link"),
        clean_text("text").alias("text"),
    )
    text = render_template(
        NEWS_TEXT,
        title=clean_text(string_or_empty("title")),
        description=clean_text(string_or_empty("description")),
    )
    news_items = filter_valid_lines(parsed_news).select(
        "key",
        "words",
        lit(RSS).alias("origin"),
        when(col("undated"), NO_DATE)
        .otherwise(col("pub_date").cast("string"))
        .alias("day"),
        "source",
        "link",
        text.alias("text"),
    )
    # News tasks take longest, so put them first in the union to schedule them first.
    return news_items.unionByName(tweet_items)


def explode_matched_words(items: DataFrame) -> DataFrame:
    """Return one row per item and matched `word`."""
    return items.select(explode("words").alias("word"), *ITEM_COLUMNS)


def match_keyword_items(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame
) -> DataFrame:
    """Return one row per watch word and distinct tweet or news line that matches it."""
    watch_list = WatchList(watch_words)
    items = union_as_items(
        watch_list.matching(select_tweet_keys(tweets), "text", wildcards=True),
        parse_news_with_key(
            watch_list.matching(news_lines.select("line"), "line", wildcards=False)
        ),
    )
    return explode_matched_words(items)


def items_with_background(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame
) -> DataFrame:
    """Return all distinct tweets and news lines, appending a null to `words` as the all-items grouping key."""
    watch_list = WatchList(watch_words)
    items = union_as_items(
        watch_list.with_matches(
            select_tweet_keys(tweets).distinct(), "text", wildcards=True
        ),
        parse_news_with_key(
            watch_list.with_matches(
                news_lines.select("line").distinct(), "line", wildcards=False
            )
        ),
    )
    return items.withColumn("words", concat("words", array(lit(None).cast("string"))))


def filter_dated_items(items: DataFrame) -> DataFrame:
    """Cast `day` to a date and drop items without a valid one."""
    return items.withColumn("day", col("day").try_cast("date")).filter(
        col("day").isNotNull()
    )


def origin_counts() -> list[Column]:
    """Return the aggregate expressions `n_tweets` and `n_news`, which count items by origin."""
    origin = col("origin")
    return [
        count_if(origin == TWEET).alias("n_tweets"),
        count_if(origin == RSS).alias("n_news"),
    ]
