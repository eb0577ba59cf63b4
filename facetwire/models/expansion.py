"""Query expansion: find terms that occur in similar contexts to the watch words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, get, log, posexplode, sqrt

from facetwire.functions.text import words
from facetwire.operators.columns import scalar_aggregate, with_column_evaluated_once
from facetwire.operators.keywords import WatchList
from facetwire.operators.ranking import count_desc_order, top_k
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize
from facetwire.sources.news_archive import decode_news

NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)


def _build_ppmi_vectors(texts: DataFrame, min_cooccurrences: int) -> DataFrame:
    """Return the (`term`, `neighbour`) pairs with positive pointwise mutual information, stored as `weight`."""
    tokenized = with_column_evaluated_once(texts, "words", words("text"))
    occurrences = tokenized.select("words", posexplode("words").alias("at", "term"))
    neighbours = explode(
        array(*(get("words", col("at") + offset) for offset in NEIGHBOUR_OFFSETS))
    )
    pair_counts = materialize(
        occurrences.select("term", neighbours.alias("neighbour"))
        .dropna()
        .groupBy("term", "neighbour")
        .count()
    )
    term_totals = materialize(
        pair_counts.groupBy("term").agg(F.sum("count").cast("double"))
    )
    frequent_pairs = pair_counts.filter(col("count") >= min_cooccurrences)
    for join_key in ("term", "neighbour"):
        frequent_pairs = skew_aware_join(
            frequent_pairs, term_totals.toDF(join_key, f"{join_key}_total"), [join_key]
        )
    expected_count = (
        col("term_total")
        * col("neighbour_total")
        / scalar_aggregate(pair_counts, F.sum("count"))
    )
    pmi = frequent_pairs.select(
        "term", "neighbour", log(col("count") / expected_count).alias("weight")
    )
    return materialize(pmi.filter(col("weight") > 0))


def find_similar_words(
    tweets: DataFrame,
    news_lines: DataFrame,
    watch_words: DataFrame,
    top_n: int = 10,
    min_cooccurrences: int = 2,
    min_shared_neighbours: int = 2,
) -> DataFrame:
    """Return the `top_n` terms with the most similar context vectors for each watch word.

    A watch word is represented by its own tokens and the terms it already matches, all of which are
    excluded from its suggestions. `similarity` is the exact cosine similarity of the PPMI vectors.
    Only watch words are compared with the vocabulary, by joining on shared neighbours.
    A neighbour must co-occur with a term at least `min_cooccurrences` times.
    """
    news_texts = decode_news(news_lines.select("line").distinct()).select(
        explode(array("title", "description"))
    )
    vectors = _build_ppmi_vectors(
        tweets.select("text").union(news_texts).distinct(), min_cooccurrences
    )
    l2_norm = sqrt(F.sum(col("weight") ** 2))
    term_norms = materialize(vectors.groupBy("term").agg(l2_norm.alias("term_length")))

    watch_list = WatchList(watch_words)
    matched_terms = watch_list.matching(
        term_norms.select("term"), "term", wildcards=True
    ).select(explode("words"), "term")
    seed_terms = materialize(
        watch_list.words.withColumn("term", explode(words("word")))
        .union(matched_terms)
        .distinct()
    )
    watch_vectors = materialize(
        skew_aware_join(vectors, seed_terms, ["term"])
        .groupBy("word", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )

    dot_products = (
        skew_aware_join(
            vectors,
            watch_vectors.withColumnRenamed("weight", "word_weight"),
            ["neighbour"],
        )
        .groupBy("word", "term")
        .agg(
            F.sum(col("weight") * col("word_weight")).alias("product"),
            count("*").alias("shared_neighbours"),
        )
        .filter(col("shared_neighbours") >= min_shared_neighbours)
        .join(seed_terms, ["word", "term"], "left_anti")
        .join(term_norms, "term")
    )
    scored = skew_aware_join(
        dot_products,
        watch_vectors.groupBy("word").agg(l2_norm.alias("word_length")),
        ["word"],
    ).withColumn(
        "similarity",
        F.round(col("product") / col("word_length") / col("term_length"), 6),
    )
    ranked = top_k(scored, ["word"], count_desc_order("term", "similarity"), top_n)
    return ranked.select("word", "rank", "term", "similarity", "shared_neighbours")
