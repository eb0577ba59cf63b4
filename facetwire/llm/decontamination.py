"""Detect verbatim or edited copies of benchmark items in a corpus.

1. Index item n-grams as seeds. Frequent ones are kept, since a widely copied item makes its n-grams frequent.
2. Extract the passages around seed hits from each document and join them to the items on those seeds.
3. Score each item against its candidate window in the passage using Smith-Waterman alignment.

Only the word hashes of those passages are shuffled, never the text. The benchmark can be any size: a
fixed-size broadcast bitmap filters out most n-grams before the join, with no false negatives.

Matching ignores case, punctuation and whitespace. Null text has no words. Items with identical words are
deduplicated to the smallest `item_id`. Each document row is evaluated on its own text, even if duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    zeroifnull,
)

from facetwire.llm.alignment import MATCH, align_pairs
from facetwire.llm.rows import document_key, pack, unpack_row, limit_arrow_batch_size
from facetwire.llm.words import HASH_BASE, to_list_array, hash_words
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.operators.skew import SkewAwareJoin, skew_aware_join
from facetwire.scratch import discard, materialize

# Long items are compared in chunks of this many words, with 50% overlap.
CHUNK_WORDS = 128
# Words of context included in a passage before its first seed and after its last.
ALIGNMENT_MARGIN = 48
# 16 MiB, which keeps the false positive rate under 10% for a benchmark of ten million words.
BITMAP_BITS = 1 << 27

PASSAGES_SCHEMA = (
    "array<struct<first int, words array<int>, grams array<bigint>, places array<int>>>"
)
PASSAGE_ARROW_TYPE = pa.struct(
    {
        "first": pa.int32(),
        "words": pa.list_(pa.int32()),
        "grams": pa.list_(pa.int64()),
        "places": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seeding parameters and leak detection thresholds.

    An item is aligned wherever a document shares `seed_words` consecutive words with it, regardless of
    how many other items contain them. `templates` lists shared instructions that are not leaks on their
    own: their n-grams are excluded from the seeds but still score in alignments seeded by other n-grams.

    An alignment is a leak if it reaches the score of `sure_words` exact word matches, or the fraction
    `min_similarity` of a perfect score and at least `unsure_words` matches; shorter items must match in full.
    Items with fewer than `min_item_words` words are skipped because they could match by chance.
    """

    seed_words: int = 3
    templates: tuple[str, ...] = ()
    min_similarity: float = 0.6
    sure_words: int = 13
    unsure_words: int = 8
    min_item_words: int = 5


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `leaked_items` count and top-scoring leak (nulls if none)."""
    leaks = find_leaks(documents, benchmark, config)
    detail_cols = [name for name in leaks.columns if name != "key"]
    best_leak = min_by(
        struct(*detail_cols), struct(-col("alignment_score"), "item_id")
    ).alias("best")
    leak_summary = materialize(
        leaks.groupBy("key").agg(F.count("*").alias("items"), best_leak)
    )
    return skew_aware_join(
        documents.select(document_key().alias("key")), leak_summary, ["key"], "left"
    ).select(
        "key.doc_id",
        col("items").isNotNull().alias("contaminated"),
        zeroifnull("items").alias("leaked_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(documents, benchmark, config).select("key").distinct()
    )
    return unpack_row(
        skew_aware_join(
            pack(documents, key=document_key()), contaminated_keys, ["key"], "left_anti"
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the best alignment for each document `key` and leaked `item_id`.

    `similarity` is `alignment_score` divided by the score of an exact copy. The match covers the
    zero-based word offsets from `start_word` (inclusive) to `end_word` (exclusive) in the document.
    """
    limit_arrow_batch_size(documents.sparkSession)
    chunks = _chunk_benchmark_items(benchmark, config)
    seeds = _build_seed_index(chunks, config)
    passages = _extract_candidate_passages(documents, seeds, config.seed_words)
    windows = _find_alignment_windows(passages, seeds)
    discard(seeds)

    @arrow_udf("score int, start int, end int")
    def align(items: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            align_pairs(items, texts), ["score", "start", "end"]
        )

    window_words = F.slice("words", col("from") + 1, col("to") - col("from")).alias(
        "stretch"
    )
    passage_slices = skew_aware_join(
        windows, passages.drop("grams", "places"), ["passage"]
    ).select("key", "piece", (col("first") + col("from")).alias("offset"), window_words)
    candidate_pairs = SkewAwareJoin.measure(windows, chunks, ["piece"]).join(
        passage_slices, chunks
    )
    length = size("words")
    score = col("alignment.score")
    min_similar_words = greatest(
        config.min_similarity * length, lit(config.unsure_words)
    )
    required_matches = least(min_similar_words, length, lit(config.sure_words))
    aligned = with_column_evaluated_once(
        candidate_pairs, "alignment", align("words", "stretch")
    )
    leak = struct(
        score.alias("alignment_score"),
        (score / (MATCH * length)).alias("similarity"),
        (col("offset") + col("alignment.start")).alias("start_word"),
        (col("offset") + col("alignment.end")).alias("end_word"),
    )
    best_leak = min_by(
        leak, struct(-score, length, leak["start_word"], leak["end_word"])
    ).alias("best")
    return (
        aligned.filter(score >= MATCH * required_matches)
        .groupBy("key", "item_id")
        .agg(best_leak)
        .select("key", "item_id", "best.*")
    )


def _hash_words_int32(texts: pa.Array) -> Iterator[np.ndarray]:
    return (hashes.astype(np.int32) for hashes in hash_words(texts))


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    word_hashes = words.astype(np.uint64)
    count = max(len(words) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes + word_hashes[offset : offset + count]
        ) * np.uint64(HASH_BASE)
    return ngram_hashes.view(np.int64)


def _chunk_benchmark_items(
    benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Split items into distinct chunks, each with its id (`piece`), `words` and `item_id`."""

    @arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return to_list_array(_hash_words_int32(texts), np.int32)

    stride = CHUNK_WORDS // 2
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    slices = transform(starts, lambda start: F.slice("words", start, CHUNK_WORDS))
    items = benchmark.select("item_id", tokenize("text").alias("words"))
    unique_items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    chunks = unique_items.select("item_id", explode(slices).alias("words"))
    eligible_chunks = chunks.filter(size("words") >= config.min_item_words).distinct()
    return materialize(
        eligible_chunks.withColumn("piece", monotonically_increasing_id())
    )


def _broadcast_ngram_bitmap(ngrams: DataFrame) -> Broadcast:
    """Broadcast a bitmap of `BITMAP_BITS` bits with the bit for each `gram` set."""
    bit_index = pmod("gram", lit(BITMAP_BITS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        ngrams.groupBy(shiftright(bit_index, 6).cast("int")).agg(bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap)


def _bitmap_contains(bitmap: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return (bitmap[(ngrams & (BITMAP_BITS - 1)) >> 6] >> (ngrams & 63)) & 1 == 1


def _build_seed_index(chunks: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Return each seed's `gram`, chunk id (`piece`), chunk `length` and offset in the chunk (`item_place`)."""
    seed_words = config.seed_words

    @arrow_udf("array<bigint>")
    def extract_ngrams(word_lists: pa.Array) -> pa.Array:
        return to_list_array(
            (_hash_ngrams(words.values.to_numpy(), seed_words) for words in word_lists),
            np.int64,
        )

    exploded_ngrams = posexplode(extract_ngrams("words")).alias("item_place", "gram")
    ngrams = chunks.select("piece", size("words").alias("length"), exploded_ngrams)
    template_words = _hash_words_int32(pa.array(config.templates, pa.string()))
    template_ngrams = [
        ngram
        for words in template_words
        for ngram in _hash_ngrams(words, seed_words).tolist()
    ]
    return materialize(ngrams.filter(~col("gram").isin(template_ngrams)))


def _extract_candidate_passages(
    documents: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Extract each `passage` around candidate seeds: document `key`, `first` offset, `words`, `grams` and their `places`."""
    bitmap = _broadcast_ngram_bitmap(seeds)

    def iter_passages(words: np.ndarray) -> Iterator[tuple]:
        ngrams = _hash_ngrams(words, seed_words)
        hits = np.flatnonzero(_bitmap_contains(bitmap.value, ngrams))
        for cluster in (
            np.split(hits, np.flatnonzero(np.diff(hits) > 2 * ALIGNMENT_MARGIN) + 1)
            if len(hits)
            else ()
        ):
            start = max(cluster[0] - ALIGNMENT_MARGIN, 0)
            yield start, words[
                start : cluster[-1] + seed_words + ALIGNMENT_MARGIN
            ], ngrams[cluster], (cluster - start).astype(np.int32)

    @arrow_udf(PASSAGES_SCHEMA)
    def extract_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_passages(words)) for words in _hash_words_int32(texts)],
            pa.list_(PASSAGE_ARROW_TYPE),
        )

    candidates = documents.select(
        document_key().alias("key"), inline(extract_passages("text"))
    )
    passages = materialize(
        candidates.withColumn("passage", monotonically_increasing_id())
    )
    bitmap.destroy()
    return passages


def _find_alignment_windows(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the word ranges (`from`, `to`) of a `passage` where seeds locate a chunk, padded on both sides for edits.

    Seeds are bucketed by implied start offset, with one window per chunk-length bucket. This bounds
    the work per window no matter how often a passage repeats the chunk.
    """
    hits = passages.select("passage", inline(arrays_zip("grams", "places"))).toDF(
        "passage", "gram", "place"
    )
    start = col("place") - col("item_place")
    length = col("length")
    padding = ceil(length / 2).cast("int")
    grouped_hits = skew_aware_join(hits, seeds, ["gram"]).groupBy(
        "passage", "piece", length, floor(start / length)
    )
    bounds = greatest(F.min(start) - padding, lit(0)).alias("from"), (
        F.max(start) + length + padding
    ).alias("to")
    return materialize(
        grouped_hits.agg(*bounds).select("passage", "piece", "from", "to")
    )
