"""Tests for session configuration, scratch tables and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from facetwire import scratch
from facetwire.session import build_session, run_concurrently
from tests.builders import with_task_failure


def test_scratch_tables_remain_in_checkpoint_dir_until_discarded(spark):
    materialized_df = scratch.materialize(spark.range(3))
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    assert table_dir.parent == Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    scratch.discard(spark.read.parquet(str(table_dir)))
    assert materialized_df.count() == 3
    scratch.discard(materialized_df)
    assert not table_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(cluster_session)


def test_user_config_overrides_session_defaults(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(Exception, match="stopped on purpose"):
        run_concurrently(
            spark, spark.range(5).count, with_task_failure(spark.range(2)).count
        )
