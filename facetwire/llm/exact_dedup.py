"""Exact deduplication using content-defined chunking. Runs entirely in the JVM.

Chunk boundaries depend on content, so identical passages produce identical chunks regardless of
position. Chunks are deduplicated by their bytes, map-side first, to check for chunk id collisions.
This is the only step that shuffles text. After that, each document is represented by its recipe:
the ordered list of its chunk ids, about 2% of the document's size.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as empty,
and empty text has an empty recipe.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    decode,
    encode,
    explode_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from facetwire.llm.rows import text_or_empty
from facetwire.llm.words import WHITESPACE_CHARS
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192
# A chunk ends after an anchor: ANCHOR_BYTES bytes that each match their own class of 64 byte values. Multiple
# anchors let text with a small alphabet still match some. In random bytes, one position in 1,024 matches.
ANCHOR_BYTES, ANCHORS = 6, 4
SHA256_BYTES = 32
# This encoding maps each byte to one character, so a regex can split text in any script by bytes.
BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def exact_duplicates(documents: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return each row's `doc_id`, its group's canonical id (`keep_id`), `group_size`, `kept` and `text_sha256`.

    The canonical row has the most code points, with ties broken by smallest id, nulls last. Exactly
    one row per group is `kept`, even if that row is duplicated. Other columns are ignored.
    """
    normalized = documents.select(
        "doc_id",
        char_length(text_or_empty()).alias("length"),
        _remove_whitespace().alias("squeezed"),
    )
    recipes = materialize(
        normalized.select(
            struct(
                (-col("length")).alias("shortness"),
                isnull("doc_id").alias("unnamed"),
                "doc_id",
                monotonically_increasing_id().alias("row"),
            ).alias("claim"),
            _compute_chunk_ids(
                col("squeezed"), find_collision_free_id_bytes(documents, id_bytes)
            ).alias("recipe"),
            sha2("squeezed", 256).alias("text_sha256"),
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.min("claim").alias("best"), count("*").alias("rows")
    )
    canonical = coalesce("best", "claim")
    return skew_aware_join(
        recipes, materialize(groups.filter(col("rows") > 1)), ["recipe"], "left"
    ).select(
        "claim.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (canonical == col("claim")).alias("kept"),
        "text_sha256",
    )


def chunk_store(documents: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return each distinct `chunk` in the corpus, as bytes, with its `chunk_id`."""
    chunks = documents.select(
        explode_outer(_split_into_chunks(_remove_whitespace())).alias("piece")
    ).dropna()
    unique_chunks = chunks.select(
        encode("piece", BYTE_PRESERVING_CHARSET).alias("chunk")
    ).distinct()
    return unique_chunks.select(
        _hash_chunk(col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    )


def chunk_recipes(documents: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return each row's `doc_id` and `recipe`: the ordered chunk ids that reconstruct its text without whitespace."""
    return documents.select(
        "doc_id", _compute_chunk_ids(_remove_whitespace(), id_bytes).alias("recipe")
    )


def find_collision_free_id_bytes(documents: DataFrame, id_bytes: int = 16) -> int:
    """Return a chunk id length with no collisions in the corpus, doubling `id_bytes` until one is found."""
    while (
        not chunk_store(documents, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        if id_bytes >= SHA256_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes = min(max(2 * id_bytes, 1), SHA256_BYTES)
    return id_bytes


def _remove_whitespace() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE_CHARS, text_or_empty()
    )


def _split_into_chunks(text: Column) -> Column:
    anchor_pattern = "|".join(
        "".join(_random_byte_class(anchor, pos) for pos in range(ANCHOR_BYTES))
        for anchor in range(ANCHORS)
    )
    anchored_chunk_pattern = f".{{{MIN_CHUNK_BYTES - ANCHOR_BYTES},{MAX_CHUNK_BYTES - ANCHOR_BYTES}}}?(?:{anchor_pattern})"
    pattern = f"(?s){anchored_chunk_pattern}|.{{1,{MAX_CHUNK_BYTES}}}"
    return regexp_extract_all(
        decode(text.cast("binary"), BYTE_PRESERVING_CHARSET), lit(pattern), 0
    )


def _random_byte_class(*seed: int) -> str:
    """Build a regex character class with one of every four consecutive byte values, chosen deterministically from `seed`."""
    byte_values = (
        base + hashlib.sha256(bytes([*seed, base])).digest()[0] % 4
        for base in range(0, 256, 4)
    )
    return "[" + "".join(f"\\x{value:02x}" for value in byte_values) + "]"


def _hash_chunk(chunk: Column, id_bytes: int) -> Column:
    return unhex(substring(sha2(chunk, 256), 1, 2 * id_bytes))


def _compute_chunk_ids(text: Column, id_bytes: int) -> Column:
    return transform(
        _split_into_chunks(text),
        lambda chunk: _hash_chunk(encode(chunk, BYTE_PRESERVING_CHARSET), id_bytes),
    )
