"""Queries that run each operator with its production settings on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    char_length,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
)

from facetwire.llm import warc
from facetwire.llm.chat import rotate_perspectives
from facetwire.llm.decontamination import flag_contamination
from facetwire.llm.exact_dedup import exact_duplicates
from facetwire.llm.html_extraction import extract_main_text
from facetwire.llm.mixing import mix_sources
from facetwire.llm.rows import text_or_empty
from facetwire.llm.sharding import assign_shards
from facetwire.llm.simhash import group_near_duplicates
from facetwire.llm.tables import read_corpus_table
from facetwire.llm.toxicity import ToxicityModel, fit_from_labels, score_toxicity
from facetwire.llm.url_filter import ALLOW, BLOCK, apply_url_rules, site_rule
from facetwire.llm.words import word_count
from facetwire.operators.ranking import rank_all
from facetwire.scratch import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS, RECORD_HEADER_BYTES = 24, 8
MIN_REVISIT_BYTES = 100
URL_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def held_out() -> Column:
    """Return a predicate for the third of documents held out from toxicity model training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_from_labels(documents, labels.filter(~held_out()))


def build_standard_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Build a mix that assigns `SOURCE_WEIGHTS` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(documents.select("source").distinct()).withColumn(
        "corpus", lit(0)
    )
    weight = get(lit(list(SOURCE_WEIGHTS)), (col("rank") - 1) % len(SOURCE_WEIGHTS))
    weights = rank_all(sources, ["corpus"], [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )
    return mix_sources(
        documents, size, weights, [MIX_BUDGET], relative=True, max_epochs=MAX_EPOCHS
    )


def record_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        documents, train_toxicity_model(documents, labels), TOXICITY_THRESHOLD
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = build_standard_mix(doc_sizes, col("size"))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, then read back and summarize them."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        warc.build_warc_records(
            read_corpus_table(spark, data_dir, "pages"), MIN_REVISIT_BYTES
        ),
        archive_dir,
    )
    return warc.summarize_archived_pages(warc.read_archives(spark, archive_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the best alignment for those that do."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, default=ALLOW
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so assignments are unstable as more are added."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), record_bytes(), SHARDS
    ).select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", char_length("text").cast("bigint").alias("n_chars")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a loss mask, once per participating role."""
    return rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), speaker="role"
    )
