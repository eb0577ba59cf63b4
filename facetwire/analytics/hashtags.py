"""Hashtag trends and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    size,
    sort_array,
    unix_date,
    zeroifnull,
)

from facetwire.functions.dates import utc_day
from facetwire.functions.text import digest
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.facets import MIN_COUNT
from facetwire.operators.pairs import TILE_SIZE, count_pairs
from facetwire.operators.posts import explode_hashtags
from facetwire.operators.ranking import top_k
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import materialize


def trending_hashtags(
    tweets: DataFrame, top: int = 20, history_days: int = 7
) -> DataFrame:
    """Return each day's top trending hashtags, scored as (tweet count + 1) / (trailing daily mean + 1)."""
    daily = (
        explode_hashtags(tweets)
        .groupBy("tag", utc_day("created_at").alias("day"))
        .agg(count_distinct("id").alias("n"))
    )
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("day"))
        .rangeBetween(-history_days, -1)
    )
    scored = (
        daily.withColumn("prior_n", zeroifnull(F.sum("n").over(lookback_window)))
        .withColumn(
            "score", (col("n") + 1) * history_days / (col("prior_n") + history_days)
        )
        .filter(col("n") >= MIN_COUNT)
    )
    return top_k(scored, ["day"], [desc("score"), "tag"], top).select(
        "day", "rank", "tag", "n", "prior_n", "score"
    )


def _count_hashtag_sets(tweets: DataFrame) -> DataFrame:
    """Count the tweets (`n`) for each distinct hashtag set, stored as the sorted array `members`."""
    tags_per_tweet = (
        explode_hashtags(tweets)
        .groupBy("id")
        .agg(sort_array(collect_set("tag")).alias("members"))
    )
    return materialize(tags_per_tweet.groupBy("members").agg(count("*").alias("n")))


def _count_frequent_hashtags(tag_sets: DataFrame) -> DataFrame:
    """Count tweets per hashtag, keeping the hashtags frequent enough to be part of a frequent pair."""
    tag_counts = (
        tag_sets.select(explode("members").alias("tag"), "n")
        .groupBy("tag")
        .agg(F.sum("n").alias("total"))
    )
    return materialize(tag_counts.filter(col("total") >= MIN_COUNT))


def _count_frequent_pairs(tag_sets: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Count tweets (`n`) per frequent pair (`a`, `b`), first pruning infrequent hashtags from very large sets."""
    is_large = size("members") > TILE_SIZE
    if not tag_sets.filter(is_large).isEmpty():
        large_sets = tag_sets.filter(is_large).withColumn("set", digest("members"))
        tags = large_sets.select("set", "n", explode("members").alias("tag"))
        frequent_tags = skew_aware_join(
            tags, tag_counts.select("tag"), ["tag"], "left_semi"
        )
        pruned_sets = frequent_tags.groupBy("set", "n").agg(
            sort_array(collect_list("tag")).alias("members")
        )
        tag_sets = tag_sets.filter(~is_large).unionByName(pruned_sets.drop("set"))
    return count_pairs(tag_sets, ["n"]).filter(col("n") >= MIN_COUNT)


def build_hashtag_graph(tweets: DataFrame) -> DataFrame:
    """Return an edge (`a`, `b`) per hashtag pair found in two or more tweets, weighted by tweet count `n`."""
    tag_sets = _count_hashtag_sets(tweets)
    return _count_frequent_pairs(tag_sets, _count_frequent_hashtags(tag_sets))


def hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """Return the hashtag pairs that co-occur in two or more tweets, with their lift."""
    tag_sets = _count_hashtag_sets(tweets)
    tag_counts = _count_frequent_hashtags(tag_sets)
    pairs = pair_counts = materialize(_count_frequent_pairs(tag_sets, tag_counts))
    for side in ("a", "b"):
        pairs = SkewAwareJoin.measure(pair_counts, tag_counts, [side]).join(
            pairs, tag_counts.toDF(side, f"n_{side}")
        )
    lift = (
        col("n").cast("double")
        * scalar_aggregate(tag_sets, F.sum("n"))
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select(
        col("a").alias("tag_a"),
        col("b").alias("tag_b"),
        "n",
        "n_a",
        "n_b",
        lift.alias("lift"),
    )
