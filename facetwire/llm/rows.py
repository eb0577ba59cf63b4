"""Helpers for passing input rows through joins, windows and Python UDFs without column name collisions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a batch size.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MiB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def pack(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so that `extra_columns` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing input columns of the same name."""
    if not result_columns:
        return packed.select("row.*")
    temp_column = f"results_{uuid.uuid4().hex}"
    combined = packed.select("row.*", struct(*result_columns).alias(temp_column))
    return (
        combined.drop(*result_columns).select("*", f"{temp_column}.*").drop(temp_column)
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by `doc_id`, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )
