"""Deduplicate fetched tweets into posts and extract their words, hashtags, links and profiles."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower

from facetwire.functions.text import digest, links, words
from facetwire.operators.ranking import latest_per_key

# Deduplication key: two fetched rows are the same post if all of these columns match.
POST_COLUMNS = (
    "id",
    "created_at",
    "screen_name",
    "text",
    "source",
    "lang",
    "in_reply_to_screen_name",
    "hashtag_entities",
    "user_mention_entities",
    "media_entities",
)

# A user's latest profile comes from their last row when sorted by these columns.
PROFILE_ORDER = ("id", "file_day", "author")


def select_posts(tweets: DataFrame, *keys: str) -> DataFrame:
    """Select the keys and post columns without deduplicating."""
    return tweets.withColumn("screen_name", col("author.screen_name")).select(
        *keys, *POST_COLUMNS
    )


def deduplicate_posts(
    tweets: DataFrame, *keys: str, columns: Collection[str] = POST_COLUMNS
) -> DataFrame:
    """Deduplicate posts within each key group, returning the keys and `columns`.

    If the text is not requested, the unselected columns are replaced with a hash to reduce shuffle size.
    """
    output_columns = [*keys, *(column for column in POST_COLUMNS if column in columns)]
    posts = select_posts(tweets, *keys)
    if "text" not in columns:
        posts = posts.select(
            *output_columns, digest(*posts.drop(*output_columns).columns)
        )
    return posts.distinct().select(*output_columns)


def explode_words(df: DataFrame) -> DataFrame:
    """Explode the text into one row per `word` occurrence."""
    return df.withColumn("word", explode(words("text")))


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode the hashtags into one row per lowercased, non-null `tag`."""
    tagged = tweets.withColumn("tag", explode("hashtag_entities.text")).filter(
        col("tag").isNotNull()
    )
    return tagged.withColumn("tag", lower("tag"))


def explode_links(tweets: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct `link` in its text."""
    return tweets.filter(col("text").contains("http")).withColumn(
        "link", explode(links("text"))
    )


def get_latest_profiles(tweets: DataFrame, *keys: str) -> DataFrame:
    """Return the profile from each user's latest tweet per key group. All fields come from the same row."""
    latest = latest_per_key(
        tweets.select(*keys, "user_id", *PROFILE_ORDER),
        [*keys, "user_id"],
        PROFILE_ORDER,
    )
    return latest.select(*keys, col("id").alias("tweet_id"), "user_id", "author.*")
