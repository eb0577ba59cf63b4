"""Export tweets and news matching each watch word as TSV. A rerun overwrites the partitions for its words.

<target>/news/word=<name>/                  day, source, link and text of tweets and news
<target>/facets/word=<name>/facet=<name>/   counts of words, days and sources, in descending order
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from facetwire.functions.formats import folder_name, tsv_line
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.operators.facets import KEYWORD_FACETS, WORDS, Facet, count_facets
from facetwire.operators.keywords import (
    WatchList,
    union_as_items,
    parse_news_with_key,
    explode_matched_words,
    select_tweet_keys,
    create_watch_words_df,
)
from facetwire.scratch import materialize
from facetwire.session import run_concurrently
from facetwire.sinks.text_files import write_facets, write_lines
from facetwire.sources.lines import bad_lines, filter_valid_lines
from facetwire.sources.news_archive import parse_news_lines, read_news_lines
from facetwire.sources.tweet_archive import parse_tweet_lines, read_tweet_lines

# Text is tokenized once, before rows are exploded by matched watch word.
TOKENIZED_TEXT_FACETS = [
    Facet(WORDS.name, "terms", col) if facet is WORDS else facet
    for facet in KEYWORD_FACETS
]


class KeywordExtract(NamedTuple):
    counts: DataFrame
    n_malformed_lines: int
    n_bad_tweet_lines: int = 0


def run_keyword_extract(
    spark: SparkSession,
    tweet_source: str,
    news_source: str,
    target: str,
    words: Sequence[str],
) -> KeywordExtract:
    """Extract keyword matches from the tweet and news sources, each a directory or a glob."""
    parsed_tweets = parse_tweet_lines(read_tweet_lines(spark, tweet_source))
    news_lines = read_news_lines(spark, news_source)
    extract = write_keyword_extract(
        filter_valid_lines(parsed_tweets),
        news_lines,
        create_watch_words_df(spark, words),
        target,
    )
    return extract._replace(n_bad_tweet_lines=bad_lines(parsed_tweets).count())


def write_keyword_extract(
    tweets: DataFrame, news_lines: DataFrame, watch_words: DataFrame, target: str
) -> KeywordExtract:
    """Match all watch words in one pass and write the extract. All malformed news lines are counted and skipped."""
    spark = tweets.sparkSession
    watch_list = WatchList(watch_words)
    n_malformed_lines, matching_tweets, matching_news = run_concurrently(
        spark,
        partial(_count_malformed, news_lines),
        partial(
            materialize,
            watch_list.matching(select_tweet_keys(tweets), "text", wildcards=True),
        ),
        partial(
            materialize,
            parse_news_with_key(
                watch_list.matching(news_lines.select("line"), "line", wildcards=False)
            ),
        ),
    )
    matches = union_as_items(matching_tweets, matching_news)
    items = explode_matched_words(matches)
    tokenized = with_column_evaluated_once(
        matches, "terms", WORDS.items("text")
    ).withColumn("word", explode("words"))
    partitions = _with_word_partition(watch_list.words)

    def write_counts() -> DataFrame:
        counts = materialize(count_facets(tokenized, TOKENIZED_TEXT_FACETS, ["word"]))
        write_facets(_with_word_partition(counts), f"{target}/facets", partitions)
        return counts

    counts, _ = run_concurrently(
        spark,
        write_counts,
        partial(
            write_lines,
            _with_word_partition(items),
            tsv_line("day", "source", "link", "text"),
            f"{target}/news",
            partitions,
        ),
    )
    return KeywordExtract(counts, n_malformed_lines)


def _count_malformed(news_lines: DataFrame) -> int:
    """Count malformed lines, including duplicates. Feeds repeat lines, so each distinct line is parsed only once."""
    parsed = parse_news_lines(news_lines.groupBy("line").count())
    return parsed.filter(col("problem").isNotNull()).agg(F.sum("count")).first()[0] or 0


def _with_word_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("word", folder_name(col("word")))
