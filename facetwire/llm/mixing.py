"""Weighted source mixing using hash-threshold sampling, without sorting documents.

Each document gets a deterministic sample hash (`draw`). A source meets its target with as many full
epochs as fit, plus the documents whose hash is below a threshold. The threshold comes from a
histogram of token counts by source and hash bucket. Only the boundary bucket, where the target is
reached, is refined with finer histograms until it contains one document. All budgets use the same
hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from facetwire.llm.rows import pack, unpack_row
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import discard, materialize

SAMPLE_HASH_BITS = 60
# Each histogram has 4,096 buckets per source.
BUCKET_BITS = 12


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    budgets: Sequence[float],
    relative: bool = False,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per `budget`, with its source's `source_size` and `target`, and its number of `copies`.

    `size` is a document's token count. `budgets` are token counts or, if `relative`, multiples of the
    corpus size. Each budget is allocated in proportion to the `weight` of each `source` in `weights`.
    A source is capped at `max_epochs` times its size, and any shortfall is redistributed to the other
    sources. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing,
    and duplicate weight entries are summed. Null or negative sizes count as 0; such rows are still
    sampled by hash, unless their whole source is empty. Rows with the same source and `doc_id`
    (including null) are sampled together. Input columns are preserved unless an output column has
    the same name.
    """
    if not budgets or min(budgets) < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "a mix needs budgets of at least 0 and a positive, finite number of epochs"
        )
    sample_hash = shiftrightunsigned(
        xxhash64("doc_id", lit(seed)), 64 - SAMPLE_HASH_BITS
    )
    token_count = greatest(size.cast("bigint"), lit(0))
    hashed_docs = materialize(
        documents.select(
            _source_join_key().alias("origin"),
            sample_hash.alias("draw"),
            token_count.alias("tokens"),
        )
    )
    histogram = materialize(_build_histogram(hashed_docs, ["origin"], level=1))

    targets = _compute_targets(histogram, weights, budgets, relative, max_epochs)
    sampling_plan = _with_thresholds(targets, histogram, hashed_docs)
    discard(hashed_docs, histogram, targets)

    joined = skew_aware_join(
        pack(documents, origin=_source_join_key(), draw=sample_hash),
        sampling_plan,
        ["origin"],
    )
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    return unpack_row(
        joined.withColumn("copies", copies.cast("int")),
        "budget",
        "source_size",
        "target",
        "copies",
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times to produce the final mix."""
    return unpack_row(pack(mixed, repeat=explode(array_repeat(lit(0), col("copies")))))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source"))


def _build_histogram(
    hashed_docs: DataFrame, keys: Sequence[str], level: int
) -> DataFrame:
    bucket = shiftright("draw", SAMPLE_HASH_BITS - level * BUCKET_BITS).alias("bucket")
    aggregates = (
        F.sum("tokens").alias("tokens"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    return hashed_docs.groupBy(*keys, bucket).agg(*aggregates)


def _compute_targets(
    histogram: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    relative: bool,
    max_epochs: float,
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and remaining tokens (`wanted`)."""
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = histogram.groupBy("origin").agg(F.sum("tokens").alias("source_size"))
    weight = greatest("weight", lit(0.0))
    max_tokens = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").withColumns(
            {"weight": weight, "most": max_tokens}
        )
    )

    budget_scale = (
        (sources.agg(F.sum("source_size")).first()[0] or 0) if relative else 1
    )
    budget_rates = [
        struct(
            lit(float(budget)).alias("budget"),
            lit(_tokens_per_weight(sources, budget * budget_scale)).alias("rate"),
        )
        for budget in sorted(set(budgets))
    ]
    target = when(
        col("weight") > 0, least("most", col("rate") * col("weight"))
    ).otherwise(0.0)
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    result_columns = {
        "target": target,
        "epochs": epochs,
        "wanted": target - epochs * col("source_size"),
    }
    per_budget = sources.select("*", inline(array(*budget_rates))).withColumns(
        result_columns
    )
    targets = materialize(
        per_budget.select("origin", "budget", "source_size", *result_columns)
    )
    discard(sources)
    return targets


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the tokens allocated per unit of weight after redistributing the shortfall of capped sources."""
    rate = 0.0
    while True:
        is_capped = col("most") <= rate * col("weight")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("most"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight:
            return math.inf
        next_rate = (budget - (capped_tokens or 0.0)) / uncapped_weight
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_thresholds(
    targets: DataFrame, histogram: DataFrame, hashed_docs: DataFrame
) -> DataFrame:
    """Add a `threshold` to each target. Documents whose sample hash is below it get one extra copy."""
    keys = ["origin", "budget", "wanted"]
    levels = [_find_boundary_buckets(histogram.join(targets.select(*keys), "origin"))]
    has_single_hash = col("low") == col("high")
    while not (
        unresolved := levels[-1].filter(~has_single_hash).drop("tokens")
    ).isEmpty():
        boundary_docs = skew_aware_join(hashed_docs, unresolved, ["origin"]).filter(
            col("draw").between(col("low"), col("high"))
        )
        levels.append(
            _find_boundary_buckets(
                _build_histogram(boundary_docs, keys, level=len(levels) + 1)
            )
        )

    round_up = (2 * col("wanted") >= col("tokens")).cast("bigint")
    resolved = reduce(DataFrame.unionByName, levels).filter(has_single_hash)
    thresholds = resolved.select(
        "origin", "budget", (col("low") + round_up).alias("threshold")
    )
    sampling_plan = materialize(
        targets.drop("wanted")
        .join(thresholds, ["origin", "budget"], "left")
        .fillna({"threshold": 0})
    )
    discard(*levels)
    return sampling_plan


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Find the bucket that reaches the target per source and budget, with the tokens still needed from it (`wanted`)."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    ) - col("tokens")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_tokens)
    return materialize(
        remaining.filter((col("wanted") > 0) & (col("wanted") <= col("tokens"))).drop(
            "bucket"
        )
    )
