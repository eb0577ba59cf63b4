"""Build training shards from raw documents: python corpus_pipeline.py <tables> <target>

Each stage consumes the previous stage's output, which is materialized first, so losing an executor
only requires recomputing part of one stage. Stages preserve all input columns and return no rows for
empty input. Handling of nulls, empty texts and duplicate rows is documented by each stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetwire.llm import queries
from facetwire.llm.decontamination import drop_contaminated
from facetwire.llm.mixing import explode_copies
from facetwire.llm.rows import pack, unpack_row
from facetwire.llm.sharding import assign_shards, write_shards
from facetwire.llm.simhash import drop_near_duplicates
from facetwire.llm.tables import read_corpus_table
from facetwire.llm.toxicity import drop_toxic
from facetwire.llm.words import word_count
from facetwire.scratch import discard, materialize
from facetwire.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled documents and drop those it flags. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document 0, 1 or 2 times. Null counts as a source."""
    packed_docs = pack(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count()
    )
    return unpack_row(
        explode_copies(queries.build_standard_mix(packed_docs, col("size")))
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns. Each duplicate row gets its own slot."""
    return assign_shards(docs, queries.record_bytes(), queries.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        discard(previous_docs)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and shard a corpus.")
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.target)


if __name__ == "__main__":
    main()
