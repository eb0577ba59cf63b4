"""Partitioned output where each run overwrites exactly the partitions in its scope.

A scope is a DataFrame with one row per day, report or word that the run is responsible for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct
from pyspark.sql.types import StructType

from facetwire import folders
from facetwire.operators.skew import (
    detect_hot_keys,
    is_tiny,
    skew_aware_join,
    with_salt,
)
from facetwire.session import get_shuffle_partitions

# Schema of Spark's binaryFile source, which only opens files when `content` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _has_partitions(spark: SparkSession, path: str, keys: Sequence[str]) -> bool:
    return folders.has_match(spark, f"{folders.escape_glob(path)}/{keys[0]}=*")


def _find_stale_partitions(
    df: DataFrame, path: str, keys: Sequence[str], scope: DataFrame
) -> list[str]:
    """Return the paths of existing partitions in scope that receive no new rows."""
    spark = df.sparkSession
    if not _has_partitions(spark, path, keys):
        return []
    listing_schema = StructType(
        [*StructType.fromDDL(BINARY_FILE_SCHEMA), *(df.schema[key] for key in keys)]
    )
    existing_files = (
        spark.read.format("binaryFile")
        .schema(listing_schema)
        .load(path)
        .join(scope, scope.columns, "left_semi")
    )
    stale_files = existing_files.join(
        df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return [
        row[0]
        for row in stale_files.select(regexp_replace("path", r"/[^/]*\z", ""))
        .distinct()
        .collect()
    ]


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with a fixed count, so Spark won't write thousands of small files from one task."""
    spark = df.sparkSession
    return df.repartition(
        (
            spark.sparkContext.defaultParallelism
            if is_tiny(df)
            else get_shuffle_partitions(spark)
        ),
        *keys,
    )


def rebalance_for_write(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Shuffle rows so that small partitions become one file each and large ones are written in parallel."""
    hot_keys = detect_hot_keys(df, keys, counts)
    if not hot_keys:
        return repartition_by_keys(df, keys)
    return with_salt(df, keys, hot_keys).hint("rebalance", *keys, "_salt").drop("_salt")


def overwrite_partitions(
    df: DataFrame, path: str, keys: Sequence[str], scope: DataFrame, file_format: str
) -> None:
    """Write with dynamic partition overwrite, then clear the partitions in scope that received no rows."""
    stale_paths = _find_stale_partitions(df, path, keys, scope)
    writer = df.write.format(file_format).partitionBy(*keys)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    for stale_path in stale_paths:
        df.drop(*keys).limit(0).write.save(stale_path, file_format, "overwrite")


class PartitionedTable:
    """A Parquet table partitioned by `keys`, with each file sorted by `order`.

    Small partitions become one file each, and large ones are written by several tasks unless
    `one_file` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        one_file: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.order = list(order)
        self.one_file = one_file

    def exists(self) -> bool:
        return _has_partitions(self.spark, self.path, self.keys)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(
        self, df: DataFrame, scope: DataFrame, counts: DataFrame | None = None
    ) -> None:
        """Replace the existing rows that match `scope` with `df`.

        If the scope is finer-grained than the partitioning, out-of-scope rows in the affected
        partitions are preserved. All other partitions are left untouched.

        Detecting large partitions requires an extra scan unless `counts` provides the row count
        of each partition, as in `detect_hot_keys`.
        """
        df = df.select(*self.schema.names)
        partitions = scope.select(
            *(column for column in scope.columns if column in self.keys)
        ).distinct()
        if partitions.columns != scope.columns and self.exists():
            df = df.unionByName(
                skew_aware_join(
                    self._read_only(partitions), scope, scope.columns, "left_anti"
                )
            )
        repartitioned = (
            repartition_by_keys(df, self.keys)
            if self.one_file
            else rebalance_for_write(df, self.keys, counts)
        )
        sorted_df = repartitioned.sortWithinPartitions(*self.keys, *self.order)
        overwrite_partitions(sorted_df, self.path, self.keys, partitions, "parquet")

    def _read_only(self, partitions: DataFrame) -> DataFrame:
        existing_df = self.read()
        bounds = partitions.agg(
            *(struct(F.min(key), F.max(key)) for key in partitions.columns)
        ).first()
        for key, (min_value, max_value) in zip(partitions.columns, bounds):
            existing_df = existing_df.filter(col(key).between(min_value, max_value))
        return skew_aware_join(existing_df, partitions, partitions.columns, "left_semi")
