"""Word tokenization of whole texts, as Spark expressions and on Arrow batches inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from facetwire.llm.rows import text_or_empty

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# Unicode name prefixes of scripts written without spaces. Each of their characters counts as a word.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI")
BETWEEN, JOINING, SINGLE = 0, 1, 2
# Tokenize about this many bytes at a time to keep per-task arrays small.
HASH_BATCH_BYTES = 128 * 1024
HASH_BASE = 0x9E3779B97F4A7C15


def word_count(column: str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace; 0 for null."""
    return regexp_count(text_or_empty(column), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )


def hash_words(
    texts: pa.Array, stem_lengths: Sequence[int] = ()
) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's words in order, or an empty array for null.

    Words are runs of letters and digits after NFKC normalization and case folding. Each word's
    hash is followed by those of its stems: its prefixes of the lengths in `stem_lengths` that are
    shorter than the word. A stem hashes differently from a whole word with the same spelling.
    """
    texts = texts.fill_null("")
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // HASH_BATCH_BYTES
    )
    for batch_start, batch_end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        normalized = [
            unicodedata.normalize("NFKC", text).casefold()
            for text in texts[batch_start:batch_end].to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *normalized, ""]).encode("utf-32-le"), "<u4"
        )
        starts, ends = _find_word_spans(code_points)
        if stem_lengths:
            lengths = np.array([0, *stem_lengths])
            word_idx, stem_idx = np.nonzero(lengths < (ends - starts)[:, None])
            starts, ends = starts[word_idx], np.where(
                stem_idx, starts[word_idx] + lengths[stem_idx], ends[word_idx]
            )
            hashes = _hash_spans(code_points, starts, ends) ^ (stem_idx > 0)
        else:
            hashes = _hash_spans(code_points, starts, ends)
        text_ends = np.cumsum([len(text) + 1 for text in normalized])
        yield from np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def _find_word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. `code_points` must begin and end with a space."""
    class_lookup = np.zeros(max(code_points.max() + 1, 128), np.uint8)
    for code in {*range(128), *distinct(code_points[code_points >= 128]).tolist()}:
        if unicodedata.category(chr(code))[0] in "LMN":
            class_lookup[code] = (
                SINGLE
                if unicodedata.name(chr(code), "").startswith(UNSPACED_SCRIPTS)
                else JOINING
            )
    char_classes = class_lookup.take(code_points)
    breaks = np.flatnonzero(char_classes[:-1] & char_classes[1:] != JOINING)
    return (
        breaks[char_classes[breaks + 1] != BETWEEN] + 1,
        breaks[char_classes[breaks] != BETWEEN] + 1,
    )


def _hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of all spans from one prefix sum, scaled to be position-independent."""
    powers = np.cumprod(np.full(len(code_points), HASH_BASE, np.uint64))
    sums = np.cumsum(code_points * powers)
    hashes = (
        (sums[ends - 1] - sums[starts - 1])
        * powers[-starts]
        * np.uint64(pow(HASH_BASE, -len(code_points), 1 << 64))
    )
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return hashes.view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is several times faster than the hash table of `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(arrays: Iterable[np.ndarray], dtype: type) -> pa.ListArray:
    parts = [np.empty(0, dtype), *arrays]
    offsets = np.cumsum([len(part) for part in parts], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts, dtype=dtype))
