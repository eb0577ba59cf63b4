"""Approximate aggregates from fixed-size, mergeable sketches, where exact results would shuffle every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from facetwire.functions.dates import day_period, month_period
from facetwire.operators.keywords import WatchList
from facetwire.operators.pairs import pair_summaries
from facetwire.operators.posts import deduplicate_posts, explode_words
from facetwire.scratch import materialize
from facetwire.sinks.partitions import PartitionedTable

# Sketches have 2 ** 14 entries, for a standard error below 1%.
LG_SKETCH_SIZE = 14
QUANTILE_ACCURACY = 2000


def write_author_sketches(tweets: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of the authors per report and day, and return all stored sketches."""
    sketches = materialize(
        tweets.groupBy("report", "file_day").agg(
            hll_sketch_agg("user_id", LG_SKETCH_SIZE).alias("authors"),
            count("*").alias("n_rows"),
        )
    )
    table = PartitionedTable(
        tweets.sparkSession, path, sketches.schema, ["file_day"], order=["report"]
    )
    table.replace(sketches, sketches.select("report", "file_day"))
    return table.read()


def roll_up_author_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per report-day, report-month, report and overall."""
    report = col("report")
    null_string = lit(None).cast("string")
    levels = {
        "report_day": (report, day_period("file_day")),
        "report_month": (report, month_period("file_day")),
        "report": (report, null_string),
        "all": (null_string, null_string),
    }
    grouping_sets = (
        struct(
            lit(level).alias("level"),
            report_col.alias("report"),
            period_col.alias("period"),
        )
        for level, (report_col, period_col) in levels.items()
    )
    return (
        sketches.select(inline(array(*grouping_sets)), "authors", "n_rows")
        .groupBy("level", "report", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("authors")).alias("authors"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def estimate_frequent_words(tweets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return, per language, every word with at least `min_share` of all occurrences and none below half that.

    Words are never shuffled: each task keeps one frequent-items sketch per language. With m counters
    the error is at most 3.5 / m of the total, and m is chosen to keep that under min_share / 4.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(14 / min_share)
    top_words = call_function(
        "approx_top_k", col("word"), lit(k), lit(max_items_tracked)
    )
    return (
        explode_words(deduplicate_posts(tweets))
        .groupBy("lang")
        .agg(top_words.alias("top"), count("*").alias("total"))
        .select("lang", inline("top"), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .toDF("lang", "word", "estimate", "total")
    )


def follower_quantiles(
    tweets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of author follower counts over each report's distinct tweets."""
    followers = (
        tweets.groupBy("report", "id")
        .agg(F.max("author.followers_count").alias("followers"))
        .dropna()
    )
    quantiles = percentile_approx(
        "followers", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        followers.groupBy("report")
        .agg(quantiles.alias("followers"), count("*").alias("n"))
        .withColumn("percent", lit(list(percentiles)))
        .select("report", inline(arrays_zip("percent", "followers")), "n")
    )


def keyword_audience_overlap(tweets: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Estimate the author union and intersection sizes for each pair of keywords using theta sketches."""
    author_sketches = (
        WatchList(watch_words)
        .with_matches(tweets.select("user_id", "text"), "text", wildcards=True)
        .select(explode("words").alias("word"), "user_id")
        .groupBy("word")
        .agg(theta_sketch_agg("user_id", LG_SKETCH_SIZE).alias("users"))
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", LG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return pair_summaries(author_sketches, "word").select(
        "word_a",
        "word_b",
        union_size.alias("either_users"),
        least(intersection_size, union_size).alias("both_users"),
    )
