"""Mention and reply graph analytics. Accounts are identified by lowercase screen name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    substr,
    when,
    zeroifnull,
)

from facetwire.operators import graph
from facetwire.operators.ranking import rank_all
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import leaving_only_its_result, materialize
from facetwire.sources.tables import TIMELINES


def _count_mentions(tweets: DataFrame) -> DataFrame:
    """Count the distinct tweets (`n`) in which account `src` mentions `dst`, excluding self-mentions."""
    mentions = tweets.select(
        lower("author.screen_name").alias("src"),
        explode("user_mention_entities.screen_name").alias("dst"),
        "id",
        "created_at",
    ).withColumn("dst", lower("dst"))
    src, dst = col("src"), col("dst")
    return (
        mentions.filter((src != "") & (dst != "") & (src != dst))
        .groupBy("src", "dst")
        .agg(
            count_distinct("id").alias("n"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def build_mention_edges(tweets: DataFrame) -> DataFrame:
    """Return the mention graph's edges, each with its own weight and that of the reverse edge."""
    pair_window = Window.partitionBy(least("src", "dst"), greatest("src", "dst"))
    reverse_weight = F.sum("n").over(pair_window) - col("n")
    return _count_mentions(tweets).select(
        "src", "dst", "n", reverse_weight.alias("n_back"), "first_at", "last_at"
    )


@leaving_only_its_result
def influence(tweets: DataFrame) -> DataFrame:
    """Compute each account's PageRank score and in-degree in the mention graph."""
    edges = materialize(_count_mentions(tweets).select("src", "dst", "n"))
    in_degrees = edges.groupBy(col("dst").alias("node")).count()
    return (
        graph.page_rank(edges)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("account"),
            "score",
            zeroifnull("count").alias("mentioned_by"),
        )
    )


@leaving_only_its_result
def mutual_groups(tweets: DataFrame) -> DataFrame:
    """Find the connected components of the mutual mention graph, each labeled by its minimum account name."""
    mutual_edges = materialize(
        _count_mentions(tweets)
        .groupBy(least("src", "dst").alias("a"), greatest("src", "dst").alias("b"))
        .count()
        .filter(col("count") == 2)
    )
    degrees = (
        mutual_edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    members = materialize(
        graph.connected_components(mutual_edges).join(degrees, "node")
    )
    component_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return skew_aware_join(members, component_sizes, ["component"]).select(
        col("node").alias("account"),
        col("component").alias("group_name"),
        "group_size",
        col("count").alias("partners"),
    )


@leaving_only_its_result
def distance_from_timelines(tweets: DataFrame) -> DataFrame:
    """Compute each account's distance in mention hops from the nearest account with a collected timeline."""
    timelines = (
        tweets.select("report").filter(col("report").startswith(TIMELINES)).distinct()
    )
    source_nodes = timelines.select(
        lower(substr("report", lit(len(TIMELINES) + 1))).alias("node")
    )
    edges = materialize(_count_mentions(tweets).select("src", "dst"))
    return graph.multi_source_bfs(
        edges, source_nodes.filter(col("node") != "")
    ).withColumnRenamed("node", "account")


def build_reply_threads(tweets: DataFrame) -> DataFrame:
    """Return each tweet's root, depth and thread size. `cut_off` means the root replies to a missing tweet."""
    reply_to_id = col("in_reply_to_status_id")
    parent = F.min(when(reply_to_id < col("id"), reply_to_id))
    nodes = materialize(
        tweets.groupBy(col("id").alias("node")).agg(parent.alias("parent"))
    )
    # Most tweets are not replies, so limit the root search to replies whose parent is in the archive.
    known_ids = nodes.select(col("node").alias("parent"))
    replies = materialize(
        skew_aware_join(nodes.dropna(), known_ids, ["parent"], "left_semi")
    )
    resolved_replies = graph.find_roots(replies).select(
        col("node").alias("id"), col("root").alias("root_id"), "depth"
    )

    roots = nodes.join(replies.select("node"), "node", "left_anti")
    threads = materialize(
        roots.select(
            col("node").alias("root_id"), col("parent").isNotNull().alias("cut_off")
        )
        .join(resolved_replies.groupBy("root_id").count(), "root_id", "left")
        .select("root_id", (zeroifnull("count") + 1).alias("thread_size"), "cut_off")
    )
    root_rows = threads.withColumns({"id": col("root_id"), "depth": lit(0)})
    reply_rows = skew_aware_join(
        resolved_replies, threads.filter(col("thread_size") > 1), ["root_id"]
    )
    return root_rows.unionByName(reply_rows).select(
        "id", "root_id", "depth", "thread_size", "cut_off"
    )


def response_times(tweets: DataFrame) -> DataFrame:
    """Count each report's tweets with a reply from another user, with exact median and p90 time to first reply."""
    posts = materialize(
        tweets.groupBy("id").agg(
            F.min("created_at").alias("at"),
            F.min("user_id").alias("user_id"),
            F.min("in_reply_to_status_id").alias("parent"),
        )
    )
    replies = posts.dropna().select(
        col("parent").alias("id"),
        col("at").alias("reply_at"),
        col("user_id").alias("reply_by"),
    )
    first_replies = (
        skew_aware_join(replies.distinct(), posts.drop("parent"), ["id"])
        .filter((col("reply_by") != col("user_id")) & (col("reply_at") >= col("at")))
        .groupBy("id")
        .agg(F.min(col("reply_at") - col("at")).alias("wait"))
    )
    latencies = materialize(
        tweets.select("report", "id").distinct().join(first_replies, "id", "left")
    )
    report_counts = latencies.groupBy("report").agg(
        count("*").alias("n_tweets"), count("wait").alias("n_answered")
    )

    def percentile(percent: int):
        return F.min(
            when(
                col("rank").cast("bigint") * 100 >= col("n_answered") * percent,
                col("wait"),
            )
        )

    ranked = rank_all(latencies.dropna(), ["report"], ["wait", "id"])
    percentiles = (
        skew_aware_join(ranked, report_counts, ["report"])
        .groupBy("report")
        .agg(
            percentile(50).alias("median_wait_ms"), percentile(90).alias("p90_wait_ms")
        )
    )
    return report_counts.join(percentiles, "report", "left")
