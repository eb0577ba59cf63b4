"""Size-balanced sharding using range partitioning on sampled boundaries.

A record's key is its text hash followed by its id hash, which randomizes corpus order while keeping
identical texts adjacent. Range boundaries are the quantiles of a size-weighted sample of keys. Range
sizes are computed exactly, oversized ranges are resampled and split, and consecutive ranges are then
combined into shards. Planning uses only keys and sizes, so full records are shuffled once.

The driver holds about `SAMPLES_PER_RANGE` keys for each of at most `MAX_RANGES` planned ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from facetwire.llm.rows import pack, text_or_empty, unpack_row
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.scratch import discard, materialize
from facetwire.session import get_shuffle_partitions

# A key is a positive long: 38 bits of text hash, then `COPY_BITS` to distinguish records with the same text.
COPY_BITS = 24
TEXT_BITS = 38
SAMPLES_PER_RANGE = 8
MAX_RANGES = 1_000_000
# Cap on the target range size, so that a large shard is spread across many tasks.
RANGE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class KeyRanges:
    """Statistics for non-empty ranges, in key order: min and max key, row count, total bytes and max record size."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest: np.ndarray

    @property
    def one_text(self) -> np.ndarray:
        return self.low >> COPY_BITS == self.high >> COPY_BITS

    def overfull(self, size_limit: float) -> np.ndarray:
        """Return a mask of ranges over the size limit. Single-text ranges must also exceed the largest record."""
        return self.size > np.where(
            self.one_text, max(size_limit, self.largest.max(initial=0)), size_limit
        )


def assign_shards(
    documents: DataFrame,
    size: Column,
    num_shards: int,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard) columns, partitioned and sorted in that order.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean or the size of
    the largest record, whichever is greater. Identical texts share a shard unless there are too many
    to stay within that bound.

    Null text is treated as empty, and sizes that are null or below 1 count as 1. Duplicate rows and
    rows with a null `doc_id` each get their own slot. With fewer texts than shards, some shards are
    empty. Input columns are preserved unless an output column has the same name.
    """
    if num_shards < 1 or not 2 * num_shards / MAX_RANGES <= tolerance <= 1:
        raise ValueError(
            f"need at least one shard, and a tolerance between 2 * shards / {MAX_RANGES} and 1"
        )
    text_prefix = shiftleft(
        _hash_bits(TEXT_BITS, text_or_empty(), lit(seed)), COPY_BITS
    )
    key = text_prefix + _hash_bits(COPY_BITS, col("doc_id"))
    records = pack(
        documents, key=key, id=col("doc_id"), size=greatest(size.cast("bigint"), lit(1))
    )

    ranges, size_limit = _compute_balanced_ranges(records, num_shards, tolerance)
    if (needs_salting := ranges.overfull(size_limit)).any():
        records = _salt_duplicate_keys(records, ranges, needs_salting)
        ranges, _ = _compute_balanced_ranges(records, num_shards, tolerance)

    num_partitions = get_shuffle_partitions(documents.sparkSession)
    midpoints = (np.cumsum(ranges.size) - ranges.size / 2) / max(ranges.size.sum(), 1)
    shard_ids = (midpoints * num_shards).astype(np.int64)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    assigned = _with_range_values(
        records,
        ranges.low,
        task=midpoints * num_partitions,
        shard=shard_ids,
        first_slot=first_slot,
    )

    with_int_ids = assigned.withColumns(
        {name: col(name).cast("int") for name in ("task", "shard")}
    )
    range_window = Window.partitionBy("task", "shard", "first_slot").orderBy(
        "key", "id"
    )
    slot = col("first_slot") + row_number().over(range_window) - 1
    return unpack_row(
        with_int_ids.repartitionById(num_partitions, "task").withColumn("slot", slot),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write the output of `assign_shards` to `shard=<n>` directories, where file name order matches slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _hash_bits(num_bits: int, *columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - num_bits)


def _compute_balanced_ranges(
    records: DataFrame, num_shards: int, tolerance: float
) -> tuple[KeyRanges, float]:
    """Return balanced key ranges and their size limit. Any range that is still oversized contains a single key."""
    aggregates = (
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    key_stats = materialize(records.groupBy("key").agg(*aggregates))
    ranges = _collect_range_stats(key_stats.withColumn("range", lit(0)))
    total_size = int(ranges.size.sum())
    target_size = max(
        min(total_size / num_shards * tolerance / 2, RANGE_BYTES),
        total_size / MAX_RANGES,
    )

    for attempt in count():
        needs_split = ranges.overfull(2 * target_size) & (ranges.low < ranges.high)
        if not needs_split.any():
            break
        boundaries = np.union1d(
            ranges.low,
            _sample_range_boundaries(
                key_stats, ranges, needs_split, target_size, attempt
            ),
        )
        ranges = _collect_range_stats(
            _with_range_values(key_stats, boundaries, range=np.arange(len(boundaries)))
        )
    discard(key_stats)
    return ranges, 2 * target_size


def _collect_range_stats(key_stats: DataFrame) -> KeyRanges:
    aggregates = (
        F.min("key"),
        F.max("key"),
        F.sum("rows"),
        F.sum("size"),
        F.max("largest"),
    )
    range_stats = (
        key_stats.groupBy("range")
        .agg(*aggregates)
        .toArrow()
        .sort_by("range")
        .drop_columns("range")
    )
    return KeyRanges(*(column.to_numpy() for column in range_stats.columns))


def _sample_range_boundaries(
    key_stats: DataFrame,
    ranges: KeyRanges,
    needs_split: np.ndarray,
    target_size: float,
    attempt: int,
) -> np.ndarray:
    """Sample boundary keys that split the flagged ranges into subranges of about `target_size`.

    A range with multiple texts is split between texts by aligning boundaries to a key stride (`unit`).
    A single-text range is split between its duplicates.
    """
    range_strides = np.where(ranges.one_text, 1, 1 << COPY_BITS)
    size_per_sample = target_size / SAMPLES_PER_RANGE
    uniform_hash = _hash_bits(53, col("key"), lit(attempt)) / float(1 << 53)
    sampled_keys = _with_range_values(
        key_stats.filter(uniform_hash * size_per_sample < col("size")),
        ranges.low,
        unit=range_strides,
        divide=needs_split,
    )
    start = (col("key") - col("key") % col("unit")).alias("start")
    sample = (
        sampled_keys.filter(col("divide") == 1)
        .groupBy(start, "unit")
        .agg(F.sum(greatest("size", lit(size_per_sample))))
    )
    starts, strides, weights = (
        column.to_numpy() for column in sample.toArrow().sort_by("start").columns
    )

    at_quantile = np.diff((np.cumsum(weights) - weights) // target_size, prepend=0) > 0
    is_hot_key = weights >= target_size
    # Splitting off each range's last stride guarantees progress even if the sample missed the range.
    last_starts = (ranges.high - ranges.high % range_strides)[needs_split]
    return np.concatenate(
        [starts[at_quantile | is_hot_key], (starts + strides)[is_hot_key], last_starts]
    )


def _with_range_values(
    records: DataFrame, boundaries: np.ndarray, **range_values: np.ndarray
) -> DataFrame:
    """Look up the range containing each `key` and add that range's values as bigint columns."""

    @arrow_udf(", ".join(f"{name} bigint" for name in range_values))
    def find_range(keys: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(boundaries, keys.to_numpy(), side="right") - 1
        columns = [
            values[range_indices].astype(np.int64) for values in range_values.values()
        ]
        return pa.StructArray.from_arrays(columns, list(range_values))

    return with_column_evaluated_once(records, "found", find_range("key")).select(
        *records.columns, "found.*"
    )


def _salt_duplicate_keys(
    records: DataFrame, ranges: KeyRanges, needs_salting: np.ndarray
) -> DataFrame:
    """Salt the keys in ranges that are oversized because their rows share the same id and text.

    These rows differ only by position, so the result is materialized to keep the salted keys stable.
    """
    text_prefix = shiftleft(shiftright("key", COPY_BITS), COPY_BITS)
    salted_key = text_prefix + _hash_bits(COPY_BITS, monotonically_increasing_id())
    key = when(col("stuck") == 1, salted_key).otherwise(col("key"))
    return materialize(
        _with_range_values(records, ranges.low, stuck=needs_salting)
        .withColumn("key", key)
        .drop("stuck")
    )
