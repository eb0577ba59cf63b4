"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and allows
column pruning in downstream steps.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from facetwire import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_dfs: ContextVar[list[DataFrame]] = ContextVar("temporary")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="facetwire-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files are deleted when the application exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _temporary_dfs.get([]).append(materialized_df)
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`; other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            file_system, hadoop_path = folders.resolve_hadoop_path(
                df.sparkSession, _materialized_paths.pop(df)
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes within the context and delete their files on exit."""
    tracked_dfs: list[DataFrame] = []
    token = _temporary_dfs.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _temporary_dfs.reset(token)
        discard(*tracked_dfs)


def leaving_only_its_result(
    build: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_tables() as tracked_dfs:
            materialize(build(*args, **kwargs))
            result_df = tracked_dfs.pop()
        _temporary_dfs.get([]).append(result_df)
        return result_df

    return wrapper
