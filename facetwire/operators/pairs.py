"""Pairwise operators: co-occurrence counts and comparison tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, size

from facetwire.operators.ranking import rank_all
from facetwire.scratch import materialize
from facetwire.session import get_shuffle_partitions

TILE_SIZE = 256


def count_pairs(itemsets: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
    """Sum the weights of the sets containing both `a` and `b`, for each pair with a < b.

    `itemsets` has one row per distinct sorted `members` array, so each set is exploded once however
    often it occurs. Large sets are split into tiles and repartitioned across the cluster, so no task
    generates more than `TILE_SIZE` x `TILE_SIZE` pairs at a time.
    """

    def slice_tile(index_column: str):
        return F.slice("members", col(index_column) * TILE_SIZE + 1, TILE_SIZE)

    last_tile = floor((size("members") - 1) / TILE_SIZE).cast("int")
    tiles = (
        itemsets.filter(size("members") > 1)
        .withColumn("i", explode(sequence(lit(0), last_tile)))
        .withColumn("j", explode(sequence("i", last_tile)))
        .select(
            slice_tile("i").alias("left"),
            slice_tile("j").alias("right"),
            *weight_columns,
        )
        .repartition(get_shuffle_partitions(itemsets.sparkSession), "left", "right")
    )
    return (
        tiles.select(explode("left").alias("a"), "right", *weight_columns)
        .select("a", explode("right").alias("b"), *weight_columns)
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(*(F.sum(column).alias(column) for column in weight_columns))
    )


def pair_summaries(summaries: DataFrame, key: str) -> DataFrame:
    """Return one row per pair of summaries, with the lower-keyed one in `*_a` columns and the other in `*_b`.

    Summaries are ranked and equi-joined on rank, so the work is proportional to the output size.
    """
    single_group_df = materialize(summaries).withColumn("_list", lit(0))
    ranked_df = rank_all(single_group_df, ["_list"], [key])

    def suffix_columns(suffix: str):
        return [col(column).alias(f"{column}_{suffix}") for column in summaries.columns]

    preceding_ranks = explode(sequence(lit(1), col("rank") - 1)).alias("rank")
    right_df = (
        ranked_df.filter(col("rank") > 1)
        .repartition(key)
        .select(*suffix_columns("b"), preceding_ranks)
    )
    return (
        ranked_df.select(*suffix_columns("a"), "rank")
        .join(right_df, "rank")
        .drop("rank")
    )
