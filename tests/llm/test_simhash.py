from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from facetwire.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.compare import to_multiset
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

ORIGINAL_TEXT = make_text(1, 400)
ROWS = [
    *((100 + i, f"{ORIGINAL_TEXT} {make_text(i, i)}") for i in range(40)),
    *((200 + i, make_text(2)) for i in range(30)),
    *((300 + i, make_text(10 + i)) for i in range(10)),
    (1, None),
    (2, ""),
    (3, " \t\x0b\n"),
    (4, "One"),
    (5, "oNE"),
    (6, "Émile two"),
    (7, "émile\u00a0two"),
    (8, "a b c d"),
    (8, "a b c d"),
    (8, make_text(3)),
    (None, make_text(2)),
    (None, make_text(4)),
    (9, "ba de " * 40_000 + "end"),
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64(shingle.encode(), seed=42).intdigest(), count)
        for shingle, count in shingles.items()
    ]
    bit_counts = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_brute_force(fingerprints, radius: int) -> dict:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if distance(*pair) <= radius
        ),
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = cluster_by_brute_force([fingerprint for _, fingerprint in fingerprints], 2)
    assert any(
        distance(a, b) > 2
        for group in groups.values()
        for a, b in combinations(group, 2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_brute_force_clustering(spark, expected, as_if_large):
    assert to_multiset(
        group_near_duplicates(
            with_conflicting_columns(
                make_df(spark, ROWS), "fingerprint", "component_id"
            )
        )
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark, expected):
    documents = with_conflicting_columns(make_df(spark, ROWS), "fingerprint", "leader")
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    # Two dissimilar texts share doc_id 8, and each is the representative of its own group.
    representative_ids = Counter([*{component_id for *_, component_id in expected}, 8])
    assert (
        Counter(row["doc_id"] for row in records(deduplicated_df)) == representative_ids
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_hamming_radius_and_connect_all_near_duplicates(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(8):
        value = rng.getrandbits(64)
        for _ in range(12):
            bits_to_flip = rng.sample(
                [0, 1, 2, 3, 9, 17, 31, 32, 40, 62, 63], rng.randint(1, 5)
            )
            value ^= sum(1 << bit for bit in bits_to_flip)
            fingerprints.add(to_signed_int64(value))
    edges = list(
        to_multiset(
            find_near_duplicate_edges(
                make_df(
                    spark, [(value,) for value in fingerprints], "fingerprint bigint"
                ),
                radius,
            )
        )
    )
    assert all(0 < distance(a, b) <= radius for a, b in edges)
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, radius
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_df(spark, [])).isEmpty()
