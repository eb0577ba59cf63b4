"""Rankings based on the report panels: dictionary order, monthly changes, profiles and hashtag concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collate,
    count,
    desc,
    lit,
    lower,
    posexplode,
    size,
    struct,
    trunc,
    when,
)

from facetwire.functions.dates import month_period
from facetwire.operators.facets import (
    HASHTAGS,
    MENTIONS,
    MIN_COUNT,
    USERS,
    count_facets,
    count_tweet_facets,
)
from facetwire.operators.panels import TOP_TWEET_ITEMS
from facetwire.operators.posts import deduplicate_posts, get_latest_profiles
from facetwire.operators.ranking import (
    count_desc_order,
    latest_per_key,
    rank_all,
    top_k,
)
from facetwire.scratch import materialize


def top_users_in_dictionary_order(
    tweets: DataFrame, top: int = TOP_TWEET_ITEMS
) -> DataFrame:
    """Return each report's top authors and mentions, breaking ties case-insensitively ("bex" before "Dov")."""
    counts = count_tweet_facets(tweets, ["report"], [USERS, MENTIONS])
    order = [desc("n"), collate("item", "UNICODE_CI"), "item"]
    return top_k(counts, ["report", "facet"], order, top).select(
        "report", "facet", "rank", "item", "n"
    )


def rank_changes(tweets: DataFrame, top: int = TOP_TWEET_ITEMS) -> DataFrame:
    """Return month-over-month entries, exits and rank changes in each report's top hashtags, authors and mentions."""
    monthly = tweets.withColumn("month", trunc("file_day", "month"))
    counts = materialize(
        count_tweet_facets(monthly, ["report", "month"], [HASHTAGS, USERS, MENTIONS])
    )
    next_month = add_months("month", 1)
    months = monthly.select("report", "month").distinct()
    comparable_months = months.intersect(months.select("report", next_month))

    # Emit each rank twice: as the current rank for its own month and as the previous rank for the next.
    is_previous = col("months_ago") == 1
    monthly_ranks = (
        rank_all(counts, ["report", "month", "facet"], count_desc_order())
        .select(
            "*",
            posexplode(array("month", next_month)).alias("months_ago", "later_month"),
        )
        .groupBy("report", col("later_month").alias("month"), "facet", "item")
        .agg(
            *(
                F.max(when(~is_previous, col(metric))).alias(metric)
                for metric in ("rank", "n")
            ),
            *(
                F.max(when(is_previous, col(metric))).alias(f"prev_{metric}")
                for metric in ("rank", "n")
            ),
        )
    )
    rank = col("rank")
    prev_rank = col("prev_rank")
    is_top, was_top = (
        coalesce(column <= top, lit(False)) for column in (rank, prev_rank)
    )
    change_type = (
        when(~was_top, "entered")
        .when(~is_top, "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        monthly_ranks.filter(is_top | was_top)
        .join(comparable_months, ["report", "month"])
        .withColumns({"period": month_period("month"), "move": change_type})
        .select(
            "report",
            "period",
            "facet",
            "item",
            "rank",
            "n",
            "prev_rank",
            "prev_n",
            "move",
        )
    )


def top_mentions_with_profiles(
    tweets: DataFrame, top: int = TOP_TWEET_ITEMS
) -> DataFrame:
    """Return each report's most mentioned accounts, enriched with the latest profile for each screen name."""
    tweets_with_mentions = tweets.filter(size("user_mention_entities") > 0)
    top_mentions = top_k(
        count_tweet_facets(tweets_with_mentions, ["report"], [MENTIONS]),
        ["report"],
        count_desc_order(),
        top,
    )
    profiles = get_latest_profiles(tweets).select(
        lower("screen_name").alias("account"),
        "tweet_id",
        "user_id",
        "name",
        "location",
        "followers_count",
    )
    latest_profiles = latest_per_key(profiles, ["account"], ["tweet_id", "user_id"])
    return (
        top_mentions.withColumn("account", lower("item"))
        .join(latest_profiles, "account", "left")
        .select(
            "report",
            "rank",
            "item",
            "n",
            "user_id",
            "name",
            "location",
            "followers_count",
        )
    )


def hashtag_concentration(tweets: DataFrame, top: int = TOP_TWEET_ITEMS) -> DataFrame:
    """Return each report's top hashtags with their author count and the top author's share of uses.

    A share near 1 means that a single account, often a bot, drove the hashtag into the panel.
    """
    posts = deduplicate_posts(
        tweets, "report", columns=["screen_name", HASHTAGS.column]
    )
    counts_by_author = count_facets(
        posts, [HASHTAGS], ["report", "screen_name"], min_count=1
    )
    author_sort_key = when(
        col("screen_name").isNotNull(),
        struct((-col("n")).alias("order"), "screen_name", "n"),
    )
    tag_stats = counts_by_author.groupBy("report", col("item").alias("tag")).agg(
        F.sum("n").alias("n"),
        count("screen_name").alias("n_authors"),
        F.min(author_sort_key).alias("busiest"),
    )
    return top_k(
        tag_stats.filter(col("n") >= MIN_COUNT),
        ["report"],
        count_desc_order("tag"),
        top,
    ).select(
        "report",
        "rank",
        "tag",
        "n",
        "n_authors",
        col("busiest.screen_name").alias("top_author"),
        (col("busiest.n") / col("n")).alias("top_author_share"),
    )
