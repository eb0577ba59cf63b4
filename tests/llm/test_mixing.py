from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from facetwire.llm.mixing import mix_sources, explode_copies
from facetwire.llm.words import word_count
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

SIZED = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def test_threshold_sampling_matches_full_sort_and_is_monotonic_in_budget(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["web"] * 8 + ["books", None]), rng.randint(0, 90))
        for doc_id in range(20_000)
    ]
    documents = make_df(spark, rows, SIZED).withColumn(
        "order", shiftrightunsigned(xxhash64("doc_id", lit(0)), 4)
    )
    weights = make_df(spark, [("web", 2.0), ("books", 1.0), (None, 1.0)], WEIGHTS)
    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in records(
        mix_sources(documents, col("size"), weights, [100_000, 500_000], max_epochs=2)
    ):
        groups[row["source"], row["budget"]].append(row)
        copies[row["doc_id"]][row["budget"]] = row["copies"]

    assert len(copies) == len(rows) and all(
        by_budget[100_000] <= by_budget[500_000] for by_budget in copies.values()
    )
    for (source, budget), group_rows in groups.items():
        target = budget / (2 if source == "web" else 4)
        source_size = sum(row["size"] for row in group_rows)
        assert {(row["target"], row["source_size"]) for row in group_rows} == {
            (target, source_size)
        }
        epochs, remaining = divmod(target, source_size)
        for row in sorted(group_rows, key=lambda r: r["order"]):
            assert row["copies"] == epochs + (
                remaining > 0 and 2 * remaining >= row["size"]
            )
            remaining -= row["size"]


def test_redistributes_excess_budget_from_exhausted_sources(spark):
    rows = [(1, "a", 10), (2, "b", 100), (3, "c", 1000), (4, "d", 1000)]
    weights = make_df(spark, [("a", 4.0), ("b", 2.0), ("c", 3.0), ("d", 1.0)], WEIGHTS)
    mixed_df = mix_sources(
        make_df(spark, rows, SIZED), col("size"), weights, [0, 900, 10**6], max_epochs=2
    )
    assert [
        row["target"] for row in records(mixed_df.orderBy("budget", "source"))
    ] == pytest.approx([0, 0, 0, 0, 20, 200, 510, 170, 20, 200, 2000, 2000])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", make_text(1, 100_000)),
        (1, "a", "x\x0by\u00a0z"),
        (None, "a", "x"),
        (2, "empty", None),
        (3, "empty", ""),
        (4, "unweighted", "x"),
        (5, "zero", "x"),
        (6, None, "x y"),
        (6, None, "x y"),
    ]
    base_df = make_df(spark, rows, "doc_id bigint, source string, text string")
    documents = with_conflicting_columns(base_df, "copies", "origin", "weight")
    weights = make_df(
        spark,
        [("a", 1), ("a", 1), ("empty", 1), ("zero", 0), ("zero", None), (None, 1)],
        WEIGHTS,
    )
    mixed_rows = records(
        explode_copies(
            mix_sources(
                documents, word_count(), weights, [3], relative=True, max_epochs=3
            )
        )
    )
    row_counts = Counter((row["doc_id"], row["source_size"]) for row in mixed_rows)
    assert row_counts == {(1, 100_003): 6, (None, 100_003): 3, (6, 4): 6}
    assert all(
        row["copies"] == 3 and row["weight"] == row["origin"] == row["a.b"] == "given"
        for row in mixed_rows
    )


def test_empty_input_returns_empty_mix(spark):
    documents = make_df(spark, [], SIZED)
    weights = make_df(spark, [], WEIGHTS)
    assert mix_sources(documents, col("size"), weights, [1.5], relative=True).isEmpty()
