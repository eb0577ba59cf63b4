"""Hot key detection and salting for joins on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    desc,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from facetwire.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    TINY_BYTES,
    get_shuffle_partitions,
    get_size_limit,
)

# Any key ranked beyond this limit holds under 0.1% of the rows, and is left to Spark's adaptive
# query execution (AQE) skew handling.
MAX_HOT_KEYS = 1000
# Keys with fewer rows are not worth salting, regardless of their share.
MIN_HOT_ROWS = 50_000
# Key counts are estimated from a sample in which the smallest hot key has about this many rows.
SAMPLES_PER_HOT_KEY = 500
# Several salts can hash to the same task, so each holds only a fraction of a task's target row count.
SALTS_PER_TASK = 4
BYTES_PER_ROW = 16


def is_tiny(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is too small for skew detection to pay off."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= get_size_limit(df.sparkSession, TINY_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast."""
    row_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in df.columns))
    )
    total_bytes = df.agg(F.sum(row_bytes + BYTES_PER_ROW)).first()[0] or 0
    return total_bytes <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> dict[int, int]:
    """Map the hash of each key that exceeds the target rows per task to the number of salts it needs.

    The result is an estimate. It affects only how rows are partitioned, never which rows are kept.
    `df` is not scanned if `counts` is given, with the keys and `n_rows`; partial counts are summed.
    """
    if is_tiny(df):
        return {}
    max_rows = get_size_limit(df.sparkSession, ROWS_PER_TASK)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_rows = min(max_rows, MIN_HOT_ROWS)
    key_hash = xxhash64(*keys).alias("key")
    if counts is None:
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
        hashed_df = df.select(key_hash).sample(fraction, seed=0)
        row_count = count("*") / fraction
    else:
        hashed_df = counts.select(key_hash, "n_rows")
        row_count = F.sum("n_rows")
    key_sizes = (
        hashed_df.rollup("key")
        .agg(row_count.alias("size"))
        .filter(col("size") > min_rows)
    )
    top_keys = dict(key_sizes.orderBy(desc("size"), "key").take(MAX_HOT_KEYS + 1))

    total_rows = top_keys.pop(None, 0)
    target_rows = min(max_rows, max(min_rows, total_rows / num_partitions))
    return {
        key: SALTS_PER_TASK * min(num_partitions, math.ceil(size / target_rows))
        for key, size in top_keys.items()
        if size > target_rows
    }


def _salt_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    key_hash = xxhash64(*keys)
    salt_counts = create_map(
        *(lit(value).cast("bigint") for value in chain(*hot_keys.items()))
    )
    return when(
        key_hash.isin(list(hot_keys)), element_at(salt_counts, key_hash)
    ).otherwise(1)


def with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add a `_salt` column that splits each hot key into buckets and is 0 for all other keys.

    The salt is a hash of the row and its partition ID, so exact duplicates in different partitions
    are also spread out, and the assignment is deterministic across task retries.
    """
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return df.withColumn(
        "_salt",
        pmod(
            xxhash64(*hashable_columns, spark_partition_id()),
            _salt_count(keys, hot_keys),
        ),
    )


@dataclass(frozen=True)
class SkewAwareJoin:
    """A strategy for joining many rows per key to a lookup table with one or a few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled: each hot key is salted
    across as many tasks as it needs, and only the lookup rows for those keys are replicated.
    Iterative jobs can measure skew once and reuse the strategy for many joins.
    """

    keys: Sequence[str]
    broadcast: bool = False
    hot: dict[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> SkewAwareJoin:
        if is_tiny(df):
            return cls(keys)
        return (
            cls(keys, broadcast=True)
            if fits_broadcast(lookup_df)
            else cls.shuffled(df, keys)
        )

    @classmethod
    def shuffled(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareJoin:
        """Create a shuffle join strategy that salts hot keys and supports a lookup table of any size."""
        return cls(keys, hot=detect_hot_keys(df, keys))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, left_semi or left_anti join on the configured keys."""
        keys = list(self.keys)
        if not self.hot:
            return df.join(
                F.broadcast(lookup_df) if self.broadcast else lookup_df, keys, how
            )
        salts = sequence(lit(0).cast("bigint"), _salt_count(keys, self.hot) - 1)
        replicated_df = lookup_df.withColumn("_salt", explode(salts))
        return (
            with_salt(df, keys, self.hot)
            .join(replicated_df, [*keys, "_salt"], how)
            .drop("_salt")
        )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Choose a join strategy and apply it. This scans the inputs, so materialize expensive ones first."""
    return SkewAwareJoin.measure(df, lookup_df, keys).join(df, lookup_df, how)
