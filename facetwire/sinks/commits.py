"""Plain Parquet tables with atomic commits.

Each commit is a new numbered directory that becomes visible once Spark writes its _SUCCESS marker.
Existing files are never modified, so a failed write leaves the table unchanged, and retrying a
commit ID does not duplicate data. Commits are looked up by ID, so the cost of a streaming
micro-batch does not grow with the number of previous batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetwire import folders
from facetwire.operators.ranking import latest_per_key
from facetwire.operators.skew import skew_aware_join

COMPACT_AFTER = 32


class AppendOnlyTable:
    """A table that is the union of its commits. The `commit` column holds each row's commit ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the completed commit IDs, oldest first. Requires a full directory listing."""
        return [
            commit_id
            for commit_id in self._all_finished()
            if before is None or commit_id < before
        ]

    def has(self, commit_id: int) -> bool:
        return self._finished(commit_id) is not None

    def last(self, before: int | None = None) -> int | None:
        """Return the latest completed commit ID, if any. Skips the directory listing if `before - 1` is complete."""
        if before and self.has(before - 1):
            return before - 1
        return max(self.numbers(before), default=None)

    def write(self, df: DataFrame, commit_id: int) -> DataFrame:
        """Commit `df` under `commit_id`, superseding any earlier attempt, and return the stored rows."""
        commit_dir = self._folder(commit_id, self._attempts(commit_id))
        commit_df = df.withColumn("commit", lit(commit_id).cast("bigint"))
        commit_df.write.parquet(commit_dir)
        return self.spark.read.schema(commit_df.schema).parquet(commit_dir)

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all completed commits by default."""
        paths = list(
            self._all_finished().values()
            if commit_ids is None
            else map(self._finished, commit_ids)
        )
        if not paths or None in paths:
            raise FileNotFoundError(f"{self.path} lacks the commits to read")
        return self.spark.read.parquet(*paths)

    def _folder(self, commit_id: int, attempt: int) -> str:
        return f"{self.path}/{commit_id:010d}-{attempt:04d}"

    def _attempts(self, commit_id: int) -> int:
        return next(
            attempt
            for attempt in count()
            if not folders.exists(self.spark, self._folder(commit_id, attempt))
        )

    def _finished(self, commit_id: int) -> str | None:
        """Return the directory of the commit's latest successful attempt, if any."""
        attempt_dirs = (
            self._folder(commit_id, attempt)
            for attempt in reversed(range(self._attempts(commit_id)))
        )
        return next(
            (
                path
                for path in attempt_dirs
                if folders.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )

    def _all_finished(self) -> dict[int, str]:
        markers = folders.matches(
            self.spark, f"{folders.escape_glob(self.path)}/[0-9]*-*/_SUCCESS"
        )
        paths = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {int(path.rpartition("/")[2].partition("-")[0]): path for path in paths}


class UpsertTable:
    """A merge-on-read table with one row per key. Each commit stores only inserted or updated rows.

    Upsert cost scales with the size of the changes, not of the table. Every `COMPACT_AFTER` commits,
    the table is compacted into a full snapshot, and reads start from the latest snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._changes = AppendOnlyTable(spark, f"{path}/changes")
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots")

    def exists(self, before: int | None = None) -> bool:
        return self._changes.last(before) is not None

    def next_number(self) -> int:
        return max(self._changes.numbers(), default=-1) + 1

    def upsert(self, df: DataFrame, commit_id: int | None = None) -> int:
        """Upsert `df` and return the commit ID. Keys must be unique and non-null."""
        commit_id = self.next_number() if commit_id is None else commit_id
        self._changes.write(df, commit_id)
        if commit_id and commit_id % COMPACT_AFTER == 0:
            self._snapshots.write(
                self.read(before=commit_id + 1).withColumnRenamed(
                    "commit", "_written_in"
                ),
                commit_id,
            )
        return commit_id

    def read(
        self, before: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to commit `before`.

        The `commit` column holds the ID of the commit that last wrote each row. `within` holds the
        values to filter on for a subset of the key columns; this filter is applied before the latest
        version of each row is selected.
        """
        latest = self._changes.last(before) or 0
        snapshot_id = next(filter(self._snapshots.has, range(latest, 0, -1)), -1)
        change_ids = list(filter(self._changes.has, range(snapshot_id + 1, latest + 1)))
        if snapshot_id < 0:
            base_df = self._changes.read(change_ids[:1])
            change_ids = change_ids[1:]
        else:
            base_df = (
                self._snapshots.read([snapshot_id])
                .drop("commit")
                .withColumnRenamed("_written_in", "commit")
            )
        if not change_ids:
            return (
                base_df
                if within is None
                else skew_aware_join(base_df, within, within.columns, "left_semi")
            )
        changes_df = self._changes.read(change_ids)
        if within is not None:
            versions_df = skew_aware_join(
                base_df.unionByName(changes_df), within, within.columns, "left_semi"
            )
            return latest_per_key(versions_df, self.keys, ["commit"])
        latest = (
            changes_df
            if len(change_ids) == 1
            else latest_per_key(changes_df, self.keys, ["commit"])
        )
        return latest.unionByName(
            base_df.join(changes_df.select(*self.keys), self.keys, "left_anti")
        )
