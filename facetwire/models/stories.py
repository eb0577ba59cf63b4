"""Cluster articles and tweets about the same event into stories.

Two articles belong to the same story if they appear within a few days and share a fingerprint: a
MinHash band of either their three-word shingles or their body words combined with the headline.
Instalments of a recurring news column share only a title, so they are not merged. Matching is
transitive, so a story can span the full duration of an event. A tweet is assigned to a story if it
links to one of its articles or quotes one of its headlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from facetwire.analytics.news import get_latest_articles
from facetwire.functions.dates import utc_day
from facetwire.functions.formats import render_template, string_or_empty
from facetwire.functions.text import words
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.operators.graph import connected_components
from facetwire.operators.keywords import RSS, TWEET, TWEET_SOURCE, origin_counts
from facetwire.operators.posts import explode_links
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import leaving_only_its_result, materialize

MAX_DAYS_APART = 3
MIN_HEADLINE_WORDS = 4
SHINGLE_SIZE = 3
# Articles share a band with probability 0.996 at 70% Jaccard similarity of shingles, and 0.002 at 10%.
LSH_BANDS = 20
HASHES_PER_BAND = 4
# Given the same headline, bodies share a band with probability 0.93 at 50% Jaccard similarity of words, and 0.02 at 10%.
HASHES_PER_BODY_BAND = 3
TWEET_MARKUP = r"https?://\S*|[@#]\S+"


def _with_headline_hash(df: DataFrame, text: Column, min_words: int) -> DataFrame:
    """Add `headline`, a hash of the text's word sequence, or null if it is too short to identify an event."""
    headline_hash = when(size("headline") >= min_words, xxhash64("headline"))
    return with_column_evaluated_once(df, "headline", words(text)).withColumn(
        "headline", headline_hash
    )


def _compute_minhash_bands(token_hashes: DataFrame, hashes_per_band: int) -> DataFrame:
    """Return one (`node`, `day`, `fingerprint`) row per MinHash band of an article's `part` hashes."""
    minhashes = [
        F.min(xxhash64("part", lit(seed)))
        for seed in range(LSH_BANDS * hashes_per_band)
    ]
    bands = array(*(xxhash64(*minhashes[band::LSH_BANDS]) for band in range(LSH_BANDS)))
    signatures = token_hashes.groupBy("node", "day").agg(bands.alias("bands"))
    return signatures.select("node", "day", explode("bands").alias("fingerprint"))


def _compute_fingerprints(articles: DataFrame, min_words: int) -> DataFrame:
    shingle_starts = explode(sequence(lit(1), size("words") - SHINGLE_SIZE + 1))
    shingles = (
        with_column_evaluated_once(
            articles, "words", concat(words(string_or_empty("title")), "body")
        )
        .filter(size("words") >= max(min_words, SHINGLE_SIZE))
        .withColumn("start", shingle_starts)
        .withColumn("part", xxhash64(F.slice("words", "start", SHINGLE_SIZE)))
    )
    body_words = articles.dropna(subset="headline").withColumn("word", explode("body"))
    headline_body_hashes = body_words.withColumn("part", xxhash64("headline", "word"))
    return _compute_minhash_bands(shingles, HASHES_PER_BAND).union(
        _compute_minhash_bands(headline_body_hashes, HASHES_PER_BODY_BAND)
    )


def _build_article_edges(fingerprints: DataFrame) -> DataFrame:
    """Connect articles to the minimum node per fingerprint and day, and chain those nodes across nearby days.

    This yields the same components as pairwise edges, with fewer edges than articles per fingerprint.
    """
    daily_buckets = fingerprints.groupBy("fingerprint", "day").agg(
        F.min("node").alias("b"), count("*").alias("size")
    )
    window = Window.partitionBy("fingerprint").orderBy("day")
    previous_node = when(
        datediff("day", lag("day").over(window)) <= MAX_DAYS_APART,
        lag("b").over(window),
    )
    matched_buckets = materialize(
        daily_buckets.withColumn("a", previous_node).filter(
            (col("size") > 1) | col("a").isNotNull()
        )
    )
    same_day_edges = skew_aware_join(
        fingerprints,
        matched_buckets.select("fingerprint", "day", "b"),
        ["fingerprint", "day"],
    )
    return matched_buckets.select("a", "b").union(same_day_edges.select("node", "b"))


@leaving_only_its_result
def _cluster_articles(news_lines: DataFrame, min_words: int) -> DataFrame:
    """Assign each article a `story`, identified by the minimum `link` in its cluster."""
    body = words(string_or_empty("description")).alias("body")
    tokenized_df = _with_headline_hash(
        get_latest_articles(news_lines), col("title"), min_words
    ).select("link", col("first_day").alias("day"), "source", "title", "headline", body)
    articles = materialize(
        tokenized_df.withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        _build_article_edges(materialize(_compute_fingerprints(articles, min_words)))
    )
    members = materialize(articles.select("node", "link").join(components, "node"))
    story_ids = members.groupBy("component").agg(F.min("link").alias("story"))
    stories = skew_aware_join(members, story_ids, ["component"]).select("node", "story")
    clustered_articles = articles.join(stories, "node", "left").withColumn(
        "story", coalesce("story", "link")
    )
    return clustered_articles.drop("node", "body")


def _match_tweets_to_stories(
    tweets: DataFrame, clustered_articles: DataFrame, min_words: int
) -> DataFrame:
    """Return each matched tweet's item, story, day and source, taking the minimum story ID if several match."""
    posts = tweets.select(
        col("id").cast("string").alias("item"),
        render_template(TWEET_SOURCE, screen_name=col("author.screen_name")).alias(
            "source"
        ),
        utc_day("created_at").alias("day"),
        "text",
    )
    link_matches = skew_aware_join(
        explode_links(posts).drop("text"),
        clustered_articles.select("link", "story"),
        ["link"],
    ).drop("link")

    nearby_days = explode(
        sequence(date_sub("day", MAX_DAYS_APART), date_add("day", MAX_DAYS_APART))
    )
    headline_days = clustered_articles.dropna(subset="headline").select(
        "headline", nearby_days.alias("day"), "story"
    )
    headline_lookup = materialize(
        headline_days.groupBy("headline", "day").agg(F.min("story").alias("story"))
    )
    hashed_posts = _with_headline_hash(
        posts, regexp_replace("text", TWEET_MARKUP, " "), min_words
    ).dropna(subset="headline")
    headline_matches = skew_aware_join(
        materialize(hashed_posts.drop("text")), headline_lookup, ["headline", "day"]
    ).drop("headline")

    first_match = F.min(struct("story", "day", "source")).alias("first")
    return (
        link_matches.unionByName(headline_matches)
        .groupBy("item")
        .agg(first_match)
        .select("item", "first.*")
    )


def build_story_members(
    tweets: DataFrame,
    news_lines: DataFrame,
    min_headline_words: int = MIN_HEADLINE_WORDS,
) -> DataFrame:
    """Return one row per article and matched tweet, with its story, origin, item (link or ID), source and day.

    Headlines or whole articles shorter than `min_headline_words` are too generic to match on.
    """
    clustered_articles = _cluster_articles(news_lines, min_headline_words)
    item = col("link").alias("item")
    news_members = clustered_articles.select(
        "story", lit(RSS).alias("origin"), item, "source", "day", "title"
    )
    tweet_members = _match_tweets_to_stories(
        tweets, clustered_articles, min_headline_words
    ).withColumn("origin", lit(TWEET))
    return news_members.unionByName(tweet_members, allowMissingColumns=True)


def with_story_stats(members: DataFrame) -> DataFrame:
    """Add the story's first headline, date range, item counts and distinct source count to each member."""
    members = materialize(members)
    first_title = F.min(when(col("title") != "", struct("day", "item", "title")))[
        "title"
    ]
    story_stats = members.groupBy("story").agg(
        first_title.alias("headline"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *origin_counts(),
        count_distinct("source").alias("n_sources"),
    )
    return skew_aware_join(members.drop("title"), materialize(story_stats), ["story"])
