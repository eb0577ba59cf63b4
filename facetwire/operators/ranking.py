"""Skew-aware ranks, latest rows and medians per group that avoid sending a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from facetwire.operators.skew import MAX_HOT_KEYS, detect_hot_keys
from facetwire.scratch import materialize

GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def count_desc_order(item_col: str = "item", count_col: str = "n") -> list[Column]:
    """Return the standard ranking order: count descending, then item by code point, nulls last."""
    return [desc(count_col), asc_nulls_last(item_col)]


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group with a 1-based `rank`.

    For a small k, Spark's window group limit keeps only k rows per group in each task before the shuffle.
    """
    can_push_limit = k <= int(rows.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD))
    return (_with_row_number if can_push_limit else rank_all)(rows, keys, order).filter(
        col("rank") <= k
    )


def rank_all(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group. The input is scanned more than once."""
    hot_keys = detect_hot_keys(rows, keys)
    if not hot_keys:
        return _with_row_number(rows, keys, order)
    if len(hot_keys) == MAX_HOT_KEYS:
        return _with_distributed_row_number(rows, keys, order)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    small_groups = _with_row_number(rows.filter(~is_hot), keys, order)
    return small_groups.unionByName(
        _with_distributed_row_number(rows.filter(is_hot), keys, order)
    )


def _with_distributed_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, then offset local positions by the group's row count in earlier partitions."""
    sorted_rows = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_group": struct(*keys),
                "_slice": spark_partition_id(),
                "_at": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.max("_at").alias("last")
    )
    last_rank = F.sum("size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = partition_stats.select(
        "_group", "_slice", (last_rank - col("last")).alias("_shift")
    )
    rank = (col("_at") + col("_shift")).cast("int")
    return sorted_rows.join(offsets, ["_group", "_slice"]).select(
        *rows.columns, rank.alias("rank")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key by `order`, breaking ties on the other columns. Nulls sort lowest."""
    tiebreakers = [column for column in rows.columns if column not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(struct(*order, *tiebreakers)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)


def histogram_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` per key from a histogram with one row per distinct value and its count `n`."""
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_upto": F.sum("n").over(window.orderBy(value_col)),
            "_total": F.sum("n").over(window),
        }
    )
    running_count = col("_upto")
    total = col("_total")
    median_rows = cumulative.filter(
        (2 * running_count >= total) & (2 * (running_count - col("n")) <= total)
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median"))
