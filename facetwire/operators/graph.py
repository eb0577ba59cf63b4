"""Graph algorithms implemented as iterative joins.

State is written to the shared checkpoint directory every few iterations, which keeps query plans
short and limits recomputation after executor loss. Joins use `SkewAwareJoin` to spread the edges of
high-degree nodes across tasks, and incoming messages are partially aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from facetwire.operators.columns import scalar_aggregate
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import discard, materialize

DAMPING = 0.85
# Upper bound on the mean path length of a node's score contributions, for up to ten billion nodes.
LONGEST_MEAN_PATH = 150
RANK_STEPS_PER_TABLE = 8
HOPS_PER_TABLE = 4
# BFS compacts its checkpoint tables once it has this many.
MAX_SEARCH_TABLES = 16
# Iterations between checkpoints reuse one shuffle of the edges, and each output is already partitioned for the next join.
STEP_JOIN = "shuffle_hash"


def page_rank(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute weighted PageRank over materialized (`src`, `dst`, `n`) edges, returning `node` and `score`.

    Dangling-node mass is distributed uniformly, like the teleport term, so both only scale the
    result. It is therefore enough to solve x = 1 + DAMPING * inflow(x) and normalise. Every score
    has a relative error of at most `tolerance`.
    """
    nodes, transitions = _index_graph(edges)
    edge_join = SkewAwareJoin.shuffled(transitions, ["id"])
    state = checkpoint = nodes.select("id", lit(1.0).alias("x"))
    while True:
        state = state.withColumns({"start": col("x"), "gain": lit(0.0)})
        for _ in range(RANK_STEPS_PER_TABLE):
            state = _propagate_scores(
                edge_join.join(transitions, state.hint(STEP_JOIN))
            )
        checkpoint, previous = materialize(state), checkpoint
        discard(previous)
        error, decay_rate = checkpoint.agg(
            _error_bound(), try_divide(F.sum("gain"), F.sum("last_gain"))
        ).first()
        if not error or error <= tolerance:
            return nodes.join(checkpoint, "id").select(
                "node",
                (col("x") / scalar_aggregate(checkpoint, F.sum("x"))).alias("score"),
            )
        state = checkpoint.select(
            "id", _extrapolate_scores(decay_rate or 0.0).alias("x")
        )


def _index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a numeric `id` (a much cheaper join key) and edges with a damped transition weight `share`."""
    endpoints = edges.select(
        posexplode(array("dst", "src")).alias("is_src", "node"), "n"
    )
    out_weights = endpoints.groupBy("node").agg(
        F.sum(col("is_src") * col("n")).alias("total")
    )
    nodes = materialize(out_weights.withColumn("id", monotonically_increasing_id()))

    edges_with_src_id = skew_aware_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    )
    dst_ids = nodes.select(col("node").alias("dst"), col("id").alias("dst_id"))
    indexed_edges = SkewAwareJoin.measure(edges, dst_ids, ["dst"]).join(
        edges_with_src_id, dst_ids
    )
    transitions = indexed_edges.select(
        "id",
        col("dst_id").alias("dst"),
        (DAMPING * col("n") / col("total")).alias("share"),
    )
    # Zero-weight self-loops carry each node's previous state through an iteration.
    return nodes, materialize(transitions.union(nodes.select("id", "id", lit(0.0))))


def _propagate_scores(scored_edges: DataFrame) -> DataFrame:
    """Run one iteration, returning each node's score `x`, delta `gain`, previous delta and starting score."""

    def get_previous_value(column: str) -> Column:
        return F.max(when(col("share") == 0, col(column)))

    x = 1 + F.sum(col("x") * col("share"))
    return scored_edges.groupBy(col("dst").alias("id")).agg(
        x.alias("x"),
        (x - get_previous_value("x")).alias("gain"),
        get_previous_value("gain").alias("last_gain"),
        get_previous_value("start").alias("start"),
    )


def _error_bound() -> Column:
    """Return an upper bound on the relative error of any score, given the last iteration's deltas.

    Deltas of at most g bound the relative error of every x by g. So do deltas of at most
    g * x / `LONGEST_MEAN_PATH`, which saves many iterations for high-degree nodes. Normalising may
    double the sum of the two bounds.
    """
    return 4 * F.max(F.abs("gain") / (1 + F.abs("x") / LONGEST_MEAN_PATH))


def _extrapolate_scores(decay_rate: float) -> Column:
    """Estimate the limit of x, assuming its deltas shrink by a factor of `decay_rate` per iteration.

    This is power extrapolation (Haveliwala et al., 2003) and saves a third of the iterations. No error
    decays slower than `DAMPING`, and within that bound an inaccurate rate only slows convergence.
    """
    residual_ratio = min(max(decay_rate, 0.0), DAMPING) ** RANK_STEPS_PER_TABLE
    return col("x") + (col("x") - col("start")) * (
        residual_ratio / (1 - residual_ratio)
    )


def find_roots(children: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a materialized table of nodes that have a `parent`.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    halving the remaining path. A node becomes inactive as soon as it reaches its root.
    """
    state = children.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("done"),
    )
    resolved = state.filter("done")
    while not (unresolved := state.filter(~col("done")).drop("done")).isEmpty():
        ancestors = resolved.union(state.filter(~col("done"))).toDF(
            "root", "next", "steps", "done"
        )
        state = materialize(
            skew_aware_join(unresolved, ancestors, ["root"], "left").select(
                "node",
                coalesce("next", "root").alias("root"),
                (col("depth") + zeroifnull("steps")).alias("depth"),
                coalesce("done", lit(True)).alias("done"),
            )
        )
        resolved = resolved.unionByName(state.filter("done"))
    return resolved.drop("done")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the minimum node reachable over (`a`, `b`) edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the iteration count grows with
    the logarithm of a component's size, not with its diameter.
    """
    edges = materialize(
        links.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous = materialize(step(edges)), edges
            discard(previous)
    members = explode(array("high", "low")).alias("node")
    return edges.select(members, col("low").alias("component")).distinct()


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add `least`, the minimum neighbour of each edge's `end` node, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias(end)).agg(
        F.min("low").alias("least")
    )
    # The minimum neighbours are a subset of the edges, whose size is cheaper to measure.
    return SkewAwareJoin.measure(edges, edges, [end]).join(
        edges, min_neighbours, "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def multi_source_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run breadth-first search from every `node` in `sources` at once, over materialized (`src`, `dst`) edges.

    Returns each reachable node with its distance `hops` and `nearest`, the minimum source at that
    distance. Each iteration expands only the current frontier. Edges with a null endpoint are ignored.
    """
    frontier = materialize(
        sources.distinct().select(
            "node", lit(0).alias("hops"), col("node").alias("nearest")
        )
    )
    valid_edges = edges.filter(isnotnull("src") & isnotnull("dst")).select(
        col("src").alias("node"), "dst"
    )
    edge_join = SkewAwareJoin.shuffled(valid_edges, ["node"])
    checkpoints = [frontier]
    visited = frontier
    hops = 0
    while not frontier.isEmpty():
        frontiers = []
        for _ in range(HOPS_PER_TABLE):
            hops += 1
            messages_by_node = edge_join.join(valid_edges, frontier).groupBy(
                col("dst").alias("node")
            )
            frontier = messages_by_node.agg(F.min("nearest").alias("nearest")).join(
                visited, "node", "left_anti"
            )
            frontiers.append(frontier.withColumn("hops", lit(hops)))
        new_nodes = materialize(_min_hops_per_node(frontiers))
        if len(checkpoints) == MAX_SEARCH_TABLES:
            old_checkpoints = checkpoints
            checkpoints = [materialize(visited)]
            discard(*old_checkpoints)
        checkpoints.append(new_nodes)
        visited = reduce(DataFrame.union, checkpoints)
        frontier = new_nodes.filter(col("hops") == hops)
    return visited


def _min_hops_per_node(frontiers: list[DataFrame]) -> DataFrame:
    """Deduplicate nodes by minimum hop count. Frontiers exclude only checkpointed nodes, so they may overlap."""
    visits = reduce(DataFrame.union, frontiers).groupBy("node")
    return visits.agg(
        F.min("hops").alias("hops"), min_by("nearest", "hops").alias("nearest")
    )
