"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r have a midpoint. Each distinct fingerprint therefore emits
all variants within half the radius, and a shuffle on the variant co-locates nearby fingerprints.
Fingerprints are deduplicated first, so regardless of data skew the number per variant is bounded by
the size of one Hamming ball (65 for r = 2).

Text with no words, including null, has fingerprint 0 and is matched like any other. Duplicate rows
and rows sharing an id are each fingerprinted from their own text. Null ids sort last.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
)

from facetwire.llm.rows import (
    document_key,
    pack,
    text_or_empty,
    unpack_row,
    limit_arrow_batch_size,
)
from facetwire.operators.graph import connected_components
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import discard, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component)."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = skew_aware_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one copy of the row with the minimum id in each near-duplicate group, preserving all columns."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members = skew_aware_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    )
    is_representative = (col("key") == col("leader")).alias("leads")
    duplicate_keys = materialize(
        members.groupBy("key", is_representative)
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    discard(fingerprints)

    packed = pack(documents, key=document_key())
    deduplicated = skew_aware_join(
        packed, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    duplicate_representatives = duplicate_keys.filter("leads").select("key")
    if not duplicate_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            skew_aware_join(
                packed, duplicate_representatives, ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return unpack_row(deduplicated)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of non-null text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII
    whitespace and A-Z is lowercased. Text shorter than one shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value.as_py(), shingle_words) for value in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (`a`, `b`) between distinct `fingerprint` values that connect all near duplicates.

    Fingerprints sharing a variant are paired only with the one closest to that variant (the hub). Two
    near duplicates are both within `max_distance` of their midpoint's hub, so the connected components
    match those of an all-pairs comparison.
    """
    if max_distance < 0:
        raise ValueError("a distance can't be negative")
    fingerprint_col = col("fingerprint")
    with_masks = fingerprints.select(
        fingerprint_col, explode(_flip_masks((max_distance + 1) // 2)).alias("flips")
    )
    variants = with_masks.select(
        fingerprint_col, fingerprint_col.bitwiseXOR(col("flips")).alias("variant")
    ).repartition("variant")
    distance_window = Window.partitionBy("variant").orderBy(
        _hamming_distance("fingerprint", "variant"), fingerprint_col
    )
    pairs = variants.select(
        fingerprint_col, first(fingerprint_col).over(distance_window).alias("hub")
    ).filter(fingerprint_col != col("hub"))
    distinct_pairs = pairs.select(
        least(fingerprint_col, "hub").alias("a"),
        greatest(fingerprint_col, "hub").alias("b"),
    ).distinct()
    return distinct_pairs.filter(_hamming_distance("a", "b") <= max_distance)


def _hamming_distance(a: str, b: str) -> Column:
    return bit_count(col(a).bitwiseXOR(col(b)))


def _flip_masks(radius: int) -> Column:
    """Return an array of all 64-bit masks with at most `radius` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    fingerprint_col = fingerprint(text_or_empty(), shingle_words)
    return materialize(
        documents.select(
            document_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's minimum key (`leader`)."""
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("least"), F.count("*").alias("rows")
        )
    )
    components = materialize(
        connected_components(
            find_near_duplicate_edges(fingerprint_stats, max_distance)
        ).toDF("fingerprint", "component")
    )
    members = materialize(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "least",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys = materialize(
        members.groupBy("component").agg(F.min("least").alias("leader"))
    )
    representatives = materialize(
        skew_aware_join(members.drop("least"), min_keys, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    discard(fingerprint_stats, components, members, min_keys)
    return representatives
