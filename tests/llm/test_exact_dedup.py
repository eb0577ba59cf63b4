from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from facetwire.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    chunk_recipes,
    chunk_store,
    exact_duplicates,
    find_collision_free_id_bytes,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    make_text,
    records,
    with_conflicting_columns,
)

LONG_TEXT = make_text(1, 100_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "a b"),
    (5, "a\tb"),
    (6, "ab"),
    (7, "A b"),
    (8, "a\u00a0b"),
    (9, LONG_TEXT),
    (10, LONG_TEXT.replace(" ", "\r\n")),
    (11, f"{LONG_TEXT}."),
    (12, f"A new start. {LONG_TEXT}"),
    (13, "😀" * 9000),
    (14, "😀 " * 9000),
    (15, "twice"),
    (15, "twice"),
    (None, "twice"),
    (None, "alone"),
    *((100 + i, make_text(2)) for i in range(30)),
]


def squeezed(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()


def expected_rows() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[squeezed(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(content).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_duplicate_groups_match_full_text_grouping(spark, either_size):
    assert to_multiset(
        exact_duplicates(
            with_conflicting_columns(make_df(spark, ROWS), "recipe", "kept", "length")
        )
    ) == to_multiset(expected_rows())


def test_detects_id_collisions_and_increases_id_length(spark):
    documents = make_df(spark, [(i, f"text {i}") for i in range(300)])
    assert find_collision_free_id_bytes(documents, id_bytes=1) > 1
    assert all(row["kept"] for row in records(exact_duplicates(documents, id_bytes=1)))


def test_recipes_reconstruct_texts_and_reuse_chunks_of_shifted_passages(spark):
    rows = [row for row in ROWS if row[0]]
    store = {
        row["chunk_id"]: row["chunk"]
        for row in records(chunk_store(make_df(spark, rows)))
    }
    recipes = {
        row["doc_id"]: row["recipe"]
        for row in records(chunk_recipes(make_df(spark, rows)))
    }
    assert all(
        b"".join(map(store.get, recipes[doc_id])) == squeezed(text)
        for doc_id, text in rows
    )
    assert max(map(len, store.values())) <= MAX_CHUNK_BYTES
    assert len(recipes[9]) > 100 and len(set(recipes[12]) - set(recipes[9])) <= 3


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_df(spark, [])).isEmpty()


def test_physical_plans_contain_no_python_udfs(spark):
    documents = make_df(spark, ROWS[:5])
    plans = [
        get_physical_plan(transform(documents))
        for transform in (chunk_store, chunk_recipes, exact_duplicates)
    ]
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
