"""Community detection on the hashtag co-occurrence graph.

Uses the Louvain method (Blondel et al., 2008) with synchronous node moves. At each level, a node
takes the label of the neighbour with the highest modularity gain, and nodes with the same label are
merged into a single node of a much smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when, xxhash64

from facetwire.analytics.hashtags import build_hashtag_graph
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import leaving_only_its_result, materialize


def _join_node_values(
    edges: DataFrame, node_join: SkewAwareJoin, node_values: DataFrame
) -> DataFrame:
    """Join a (node, value) table to both edge endpoints, prefixing the column for `other` with `other_`."""
    value_col = node_values.columns[1]
    # Edges are bidirectional, so reversing them lets both joins reuse one skew measurement.
    reversed_edges = (
        node_join.join(edges, node_values)
        .select("other", "node", "n", value_col)
        .toDF("node", "other", "n", f"other_{value_col}")
    )
    return node_join.join(reversed_edges, node_values)


def _propose_community_moves(
    edges: DataFrame, node_join: SkewAwareJoin, degrees: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's next `community`. To prevent swaps, only the node with the lower (degree, hash) moves."""
    is_self_loop = col("node") == col("other")
    gain = when(is_self_loop, 0.0).otherwise(
        col("n") - col("degree") * (col("other_degree") / total_weight)
    )
    priority = struct(col("degree"), xxhash64("node"))
    other_priority = struct(col("other_degree").alias("degree"), xxhash64("other"))
    target = when((gain > 0) & (other_priority > priority), col("other")).otherwise(
        col("node")
    )
    best_target = F.max(struct(gain, other_priority, target.alias("target")))["target"]
    return (
        _join_node_values(edges, node_join, degrees)
        .groupBy("node")
        .agg(best_target.alias("community"))
    )


@leaving_only_its_result
def find_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign each `node` a `community`, given materialized bidirectional edges (`node`, `other`, `n`).

    Stops once a level improves modularity by less than `min_gain`.
    """
    total_weight = edges.agg(F.sum("n")).first()[0] or 1
    assignments = edges.select("node", col("node").alias("community")).distinct()
    moves, best_modularity = None, -1.0
    while True:
        inner_weight = F.sum(when(col("node") == col("other"), col("n")).otherwise(0))
        nodes = materialize(
            edges.groupBy("node").agg(
                F.sum("n").alias("degree"), inner_weight.alias("inner")
            )
        )
        modularity = (
            nodes.agg(
                F.sum(col("inner") / total_weight - (col("degree") / total_weight) ** 2)
            ).first()[0]
            or 0.0
        )
        if moves is not None and modularity > best_modularity:
            reassigned = skew_aware_join(
                assignments, moves.toDF("community", "next"), ["community"]
            )
            assignments = reassigned.select("node", col("next").alias("community"))
        if modularity < best_modularity + min_gain:
            return assignments

        best_modularity = modularity
        node_join = SkewAwareJoin.measure(edges, nodes, ["node"])
        moves = materialize(
            _propose_community_moves(
                edges, node_join, nodes.drop("inner"), total_weight
            )
        )
        community_edges = (
            _join_node_values(edges, node_join, moves)
            .groupBy("community", "other_community")
            .agg(F.sum("n"))
        )
        edges = materialize(community_edges.toDF("node", "other", "n"))


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert pairs (`a`, `b`) with weight `n` to the bidirectional edges that `find_communities` expects."""
    endpoints = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src, dst in ("ab", "ba")
        )
    )
    return materialize(pairs.select(inline(endpoints), "n"))


def detect_hashtag_communities(tweets: DataFrame) -> DataFrame:
    """Return each co-occurring tag's community, labelled by its minimum tag, and its total and intra-community weight."""
    edges = to_bidirectional_edges(build_hashtag_graph(tweets))
    assignments = find_communities(edges)

    same_community = col("community") == col("other_community")
    weights = (
        _join_node_values(
            edges, SkewAwareJoin.measure(edges, assignments, ["node"]), assignments
        )
        .groupBy("node", "community")
        .agg(
            F.sum("n").alias("weight"),
            F.sum(when(same_community, col("n")).otherwise(0)).alias("inner_weight"),
        )
    )
    communities = assignments.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("community_size")
    )
    return skew_aware_join(weights, communities, ["community"]).select(
        col("node").alias("tag"),
        col("name").alias("community"),
        "community_size",
        "weight",
        "inner_weight",
    )
