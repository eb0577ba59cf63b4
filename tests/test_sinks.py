"""Tests for sinks: overwrite behavior on reruns and table state after failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from facetwire import folders
from facetwire.sinks import commits
from facetwire.sinks.commits import AppendOnlyTable, UpsertTable
from facetwire.sinks.partitions import PartitionedTable
from facetwire.sinks.text_files import write_facets
from tests.builders import (
    with_task_failure,
    get_part_file_mtimes,
    settings,
    read_text_lines,
)
from tests.compare import to_multiset


def test_failed_commit_is_not_visible_and_repeated_commit_overwrites(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.write(spark.range(1), 0)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write(with_task_failure(spark.range(9)), 1)
    assert table.numbers() == [0]
    table.write(spark.range(5, 6), 1)
    table.write(spark.range(6, 7), 1)
    assert (
        to_multiset(table.read())
        == to_multiset(table.read([0, 1]))
        == to_multiset([(0, 0), (6, 1)])
    )
    assert [table.last(before) for before in (0, 1, 2, 9, None)] == [None, 0, 1, 1, 1]
    with pytest.raises(FileNotFoundError):
        table.read([1, 2])


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 3)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    expected = {}
    for commit_id in range(7):
        previous_state = dict(expected)
        table.upsert(spark.range(commit_id % 4, commit_id % 4 + 2))
        expected |= {commit_id % 4: commit_id, commit_id % 4 + 1: commit_id}
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert to_multiset(table.read(before=6)) == to_multiset(previous_state.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_filtered_read_scans_each_commit_once(
    spark, tmp_path, monkeypatch, capsys, either_size
):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 3)
    table = UpsertTable(spark, str(tmp_path), ["odd", "id"])
    keys_df = spark.range(1, 2).toDF("odd")
    for commit_id in range(6):
        table.upsert(
            spark.range(commit_id, commit_id + 3).select(
                (col("id") % 2).alias("odd"), "id"
            )
        )
        assert to_multiset(table.read(within=keys_df)) == to_multiset(
            table.read().filter("odd = 1")
        )
    table.read(within=keys_df).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_upsert_with_batch_id_does_not_list_earlier_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "COMPACT_AFTER", 2)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, batch_id + 2), batch_id)
    monkeypatch.setattr(
        folders, "matches", lambda *_: pytest.fail("the table was listed")
    )
    for batch_id in range(3, 6):
        assert table.exists(before=batch_id)
        table.upsert(spark.range(batch_id, batch_id + 2), batch_id)
    assert to_multiset(table.read(before=6)) == to_multiset(
        [*((batch_id, batch_id) for batch_id in range(6)), (6, 5)]
    )


def test_replace_overwrites_only_partitions_in_scope(spark, tmp_path, either_size):
    schema = "day int, report string, n int"
    table = PartitionedTable(spark, str(tmp_path), schema, ["day"])
    assert table.read().isEmpty()
    initial_df = spark.createDataFrame(
        [(1, "a", 1), (2, "a", 2), (2, "b", 3), (3, "a", 4)] + [(1, "b", 0)] * 9, schema
    )
    table.replace(initial_df, initial_df.select("day").distinct())
    original_mtimes = get_part_file_mtimes(tmp_path / "day=1")

    scope_df = spark.createDataFrame([(2, "a"), (3, "a")], "day int, report string")
    table.replace(spark.createDataFrame([(2, "a", 20)], schema), scope_df)
    assert to_multiset(table.read().filter("day > 1")) == to_multiset(
        [(2, "a", 20), (2, "b", 3)]
    )
    assert get_part_file_mtimes(tmp_path / "day=1") == original_mtimes


def test_only_large_partitions_are_written_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    df = spark.range(300).selectExpr("if(id < 3, 1, 2) AS day", "'copy' AS line")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        PartitionedTable(spark, str(tmp_path), df.schema, ["day"]).replace(
            df, df.select("day").distinct()
        )
    assert (
        len(get_part_file_mtimes(tmp_path / "day=1"))
        == 1
        < len(get_part_file_mtimes(tmp_path / "day=2"))
    )
    assert spark.read.parquet(str(tmp_path)).count() == 300


def test_large_facet_is_written_by_multiple_tasks_and_preserves_sort_order(
    spark, tmp_path, as_if_large
):
    counts_df = spark.range(300).select(
        lit("words").alias("facet"), F.hex("id").alias("item"), col("id").alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_facets(counts_df, str(tmp_path / "facets"))
    assert len(get_part_file_mtimes(tmp_path)) > 1
    assert read_text_lines(tmp_path / "facets/facet=words") == [
        f"{n}\t{n:X}" for n in reversed(range(300))
    ]
