from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from facetwire.llm.sharding import assign_shards, write_shards
from tests.builders import with_first_attempt_failure
from tests.compare import to_multiset
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

SIZED_DOCS_SCHEMA = "doc_id bigint, text string, size bigint"


def assert_shard_layout(
    sharded_rows: list[dict], input_rows: list[tuple], num_shards: int, slack: float
) -> None:
    assert Counter(
        (row["doc_id"], row["text"], row["size"]) for row in sharded_rows
    ) == Counter(input_rows)
    assert {row["shard"] for row in sharded_rows} <= set(range(num_shards))
    mean_shard_size = sum(size or 1 for *_, size in input_rows) / num_shards
    for shard in range(num_shards):
        rows_in_shard = [row for row in sharded_rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in rows_in_shard) == list(
            range(len(rows_in_shard))
        )
        assert (
            abs(sum(row["size"] or 1 for row in rows_in_shard) - mean_shard_size)
            <= slack
        )


def test_balances_shard_sizes_and_colocates_duplicates(spark):
    sizes = random.Random(0).choices([10, 50, 300], k=10_000)
    rows = [
        (doc_id, f"text {doc_id % 10_000}", sizes[doc_id % 10_000])
        for doc_id in range(30_000)
    ]
    sharded_rows = records(
        assign_shards(make_df(spark, rows, SIZED_DOCS_SCHEMA), col("size"), 7)
    )
    assert_shard_layout(sharded_rows, rows, 7, slack=0.01 * 3 * sum(sizes) / 7)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_splits_skewed_texts_and_rows_across_shards(spark):
    rows = [
        row
        for n in range(4000)
        for row in ((n, f"text {n}", 20), (n, "hot", 20), (None, None, 20))
    ]
    assert_shard_layout(
        records(
            assign_shards(make_df(spark, rows, SIZED_DOCS_SCHEMA), col("size"), 12)
        ),
        rows,
        12,
        slack=200,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None),
        (2, "", 0),
        (3, make_text(1, 100_000), 700_000),
        (4, "y", 5),
        (4, "y", 5),
        (None, "x", 1),
    ]
    sharded_rows = records(
        assign_shards(
            with_conflicting_columns(
                make_df(spark, rows, SIZED_DOCS_SCHEMA), "shard", "slot", "task"
            ),
            col("size"),
            24,
        )
    )
    assert_shard_layout(sharded_rows, rows, 24, slack=700_000)
    assert all(
        row["task"] == row["key"] == row["a.b"] == "given" for row in sharded_rows
    )


def test_layout_is_deterministic_on_retry_and_files_are_sorted_by_slot(spark, tmp_path):
    documents = make_df(
        spark,
        [(doc_id, make_text(doc_id, 3), 30) for doc_id in range(900)],
        SIZED_DOCS_SCHEMA,
    )
    write_shards(
        assign_shards(
            with_first_attempt_failure(documents), col("size"), 3, tolerance=0.2
        ),
        f"{tmp_path}/shards",
    )
    expected = assign_shards(documents.repartition(5), col("size"), 3, tolerance=0.2)
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/shards").select(*expected.columns)
    ) == to_multiset(expected)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        tables = [
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("part-*"))
        ]
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(
        make_df(spark, [], SIZED_DOCS_SCHEMA), col("size"), 24
    ).isEmpty()
