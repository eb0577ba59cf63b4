"""Hashtag recommendations based on usage among authors who share themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from facetwire.functions.dates import utc_day
from facetwire.models.communities import to_bidirectional_edges, find_communities
from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.posts import explode_hashtags
from facetwire.operators.ranking import count_desc_order, rank_all, top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import leaving_only_its_result, materialize
from facetwire.session import get_shuffle_partitions

GLOBAL_GROUP = "everyone"
# Smoothing prior added to each group's size, so very small groups do not get inflated usage rates.
PRIOR_MEMBERS = 3.0
RANKS_PER_BLOCK = 1000


def exclude_holdout_days(tweets: DataFrame, days: int) -> DataFrame:
    """Return rows created before the archive's last `days` UTC days, which are held out for evaluation."""
    day = utc_day("created_at")
    return tweets.filter(datediff(scalar_aggregate(tweets, F.max(day)), day) >= days)


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one per `rank` up to `depth`, repartitioning long ranges in blocks to avoid skew."""
    block_start = explode(sequence(lit(1), "depth", lit(RANKS_PER_BLOCK)))
    blocks = df.withColumn("first", block_start).repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "first"
    )
    ranks = explode(
        sequence("first", least("depth", col("first") + RANKS_PER_BLOCK - 1))
    )
    return blocks.withColumn("rank", ranks).drop("first", "depth")


def _detect_themes(user_tags: DataFrame) -> DataFrame:
    """Assign each `tag` a `theme`: its community in the graph of tags that authors adopted consecutively."""
    ordered_tags = materialize(
        rank_all(
            user_tags, ["user_id"], ["first_id", xxhash64("user_id", "tag"), "tag"]
        )
    )
    next_tags = ordered_tags.select(
        "user_id", (col("rank") - 1).alias("rank"), col("tag").alias("next")
    )
    endpoints = least("tag", "next").alias("a"), greatest("tag", "next").alias("b")
    pairs = (
        ordered_tags.join(next_tags, ["user_id", "rank"])
        .groupBy(*endpoints)
        .agg(count("*").alias("n"))
    )
    return find_communities(to_bidirectional_edges(pairs)).toDF("tag", "theme")


@leaving_only_its_result
def suggest_hashtags(tweets: DataFrame, per_user: int = 5) -> DataFrame:
    """Recommend the top unused hashtags for each author who has used at least one.

    Authors belong to one group (`circle`) per theme of their tags, plus a global group. A tag's score
    is its usage rate in a group times the fraction of the author's tags in that group, taking the
    maximum across groups. The work is linear in the number of (author, tag) rows, with no pairwise
    author comparisons. The ranking is exact: if an author has k tags in a group, their best unused
    tags are among its top k + `per_user`.
    """
    user_tags = materialize(
        explode_hashtags(tweets)
        .groupBy("user_id", "tag")
        .agg(F.min("id").alias("first_id"))
    )
    groups = explode(array(concat(lit("#"), "theme"), lit(GLOBAL_GROUP))).alias(
        "circle"
    )
    user_tag_groups = materialize(
        skew_aware_join(user_tags, _detect_themes(user_tags), ["tag"], "left")
        .select("user_id", "tag", groups)
        .dropna()
    )
    memberships = materialize(
        user_tag_groups.groupBy("user_id", "circle").agg(
            count("*").cast("int").alias("n_tags")
        )
    )

    group_sizes = materialize(
        memberships.groupBy("circle").agg(count("*").alias("size"))
    )
    usage_rate = (col("count") / (col("size") + PRIOR_MEMBERS)).alias("share")
    tag_usage = skew_aware_join(
        user_tag_groups.groupBy("circle", "tag").count(), group_sizes, ["circle"]
    ).select("circle", "tag", usage_rate)
    ranked_tags = materialize(
        rank_all(materialize(tag_usage), ["circle"], count_desc_order("tag", "share"))
    )

    interest = (col("n_tags") / col("count")).alias("interest")
    depth = (col("n_tags") + per_user).alias("depth")
    members = memberships.join(user_tags.groupBy("user_id").count(), "user_id")
    candidate_ranks = _explode_ranks(
        members.select("user_id", "circle", interest, depth)
    )
    candidates = (
        skew_aware_join(candidate_ranks, ranked_tags, ["circle", "rank"])
        .groupBy("user_id", "tag")
        .agg(F.max(col("share") * col("interest")).alias("score"))
        .join(user_tags, ["user_id", "tag"], "left_anti")
    )
    return top_k(
        candidates, ["user_id"], count_desc_order("tag", "score"), per_user
    ).select("user_id", "rank", "tag", "score")
