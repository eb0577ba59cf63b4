"""Toxicity classifier trained with positive-unlabelled (PU) learning on confirmed toxic texts and the raw corpus.

Unlabelled text is a mixture of both classes. Given the class prior (the fraction of toxic text), the
negative-class risk can be estimated as the loss on unlabelled text minus the prior times the loss
on positives. A flexible model drives this estimate below zero by overfitting the positives, so it
is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017).

Only the labelled texts are sampled. Their words and stems are counted over the whole corpus, and
those strongly overrepresented in positives are selected as features (`cues`). All unlabelled texts
are then hash-partitioned into blocks of bounded size; a task fits feature weights to each block with
numpy, and the weights are averaged (McDonald et al., "Efficient Large-Scale Distributed Training of
Conditional Maximum Entropy Models", 2009). Scoring reads whole texts and needs no shuffle.

Duplicate texts count once in training. A null or empty text has no features and gets the lowest
score, as does every text if there are no positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from facetwire.llm.rows import pack, text_or_empty, unpack_row, limit_arrow_batch_size
from facetwire.llm.words import distinct, to_list_array, hash_words
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import discard, materialize, temporary_tables

STEM_LENGTHS = (4, 5, 6, 7)
SAMPLE_HASH_BITS = 62
# Adam learning rate and decay rates for the first and second moment estimates.
LEARNING_RATE = 0.1
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the labelled sample, model size and per-task work, independent of corpus size.

    The vocabulary is the `max_terms` words and stems that occur in the most positive texts (at least
    two). A term is selected as a feature if its estimated precision is at least `min_precision` and
    its log-likelihood ratio is at least `min_evidence`.
    """

    max_labels: int = 50_000
    max_confirmed: int = 5_000
    max_terms: int = 250_000
    max_cues: int = 20_000
    texts_per_block: int = 100_000
    min_evidence: float = 6.0
    min_precision: float = 0.5
    steps: int = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over binary term features. `cues` holds the feature hashes in ascending order."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1; higher means more likely toxic."""
        feature_hashes = self.cues
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            sums = [
                weights[_find_feature_indices(feature_hashes, terms)].sum()
                for terms in hash_words(texts, STEM_LENGTHS)
            ]
            return pa.array(_sigmoid(bias + np.array(sums)))

        return score_texts(text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` and a `predicted` label: 1 at or above the threshold, otherwise 0.

    Rows are scored independently, including duplicates. Input columns are kept unless an output column has the same name.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = pack(documents, score=model.score(text_or_empty()))
    return unpack_row(
        scored.withColumn("predicted", (col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score(text_or_empty()) < threshold)


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train from a labelled random sample of documents, given as `doc_id` and `toxic` (0 or 1).

    Texts labelled toxic are the positives, and their fraction of the sample is the class prior; negative
    labels are used only for the prior. Null labels and ids are ignored. Conflicting labels resolve to toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).dropna()
    sampled_labels = _sample_bottom_k(
        valid_labels, _sample_hash(col("doc_id")), config.max_labels
    ).distinct()
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    is_toxic = col("toxic") == 1
    labelled = materialize(
        texts.select(
            _sample_hash().alias("draw"),
            "toxic",
            when(is_toxic, col("text")).alias("text"),
        )
    )

    resolved_labels = labelled.groupBy("draw").agg(F.max("toxic").alias("toxic"))
    num_toxic, num_labelled = resolved_labels.agg(
        count_if(is_toxic), count("*")
    ).first()
    model = fit_toxicity(
        labelled.filter(is_toxic),
        documents,
        (num_toxic + 0.5) / (num_labelled + 1),
        config,
    )
    discard(labelled)
    return model


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on positive and unlabelled `text` rows. `prior` is the fraction of unlabelled texts that are toxic."""
    if not 0 < prior < 1:
        raise ValueError("the class prior lies between 0 and 1")
    limit_arrow_batch_size(unlabelled.sparkSession)
    with temporary_tables():
        positive_sample = _sample_terms(positives, config.max_confirmed)
        texts = unlabelled.select(text_or_empty().alias("text")).withColumn(
            "draw", _sample_hash()
        )
        text_counts = materialize(texts.groupBy("draw").agg(count("*").alias("copies")))
        num_blocks = math.ceil(text_counts.count() / config.texts_per_block)
        if not num_blocks or positive_sample.isEmpty():
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
        features = _select_features(positive_sample, texts, text_counts, prior, config)
        return _fit_feature_weights(
            features,
            _collect_feature_indices(positive_sample, features),
            texts,
            num_blocks,
            prior,
            config.steps,
        )


def minimise_risk(
    positives: pa.ListArray,
    unlabelled: pa.ListArray,
    features: int,
    prior: float,
    steps: int,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, for texts given as lists of feature indices.

    `counts` gives the number of texts that each unlabelled list represents (default 1).
    With the sigmoid loss and scores s, the risk is
    `prior * mean(1 - s(positives)) + max(0, mean(s(unlabelled)) - prior * mean(s(positives)))`.
    While the second term's estimate is negative, each step performs gradient ascent on it instead.
    """
    examples = pa.concat_arrays([positives, unlabelled])
    rows = examples.value_parent_indices().to_numpy()
    columns = examples.flatten().to_numpy()
    is_positive = np.arange(len(examples)) < len(positives)
    pos_weights = is_positive * prior / len(positives)
    counts = np.ones(len(unlabelled)) if counts is None else counts
    neg_weights = (
        np.append(np.zeros(len(positives)), counts / counts.sum()) - pos_weights
    )

    parameters = np.append(np.zeros(features), np.log(prior / (1 - prior)))
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        scores = _sigmoid(
            np.bincount(rows, parameters[columns], len(examples)) + parameters[-1]
        )
        logit_grad = (
            (
                neg_weights - pos_weights
                if (neg_weights * scores).sum() >= 0
                else -neg_weights
            )
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(columns, logit_grad[rows], features), logit_grad.sum()
        )
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * gradient
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * gradient**2
        scale = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-12
        parameters -= LEARNING_RATE * first_moment / (1 - MEAN_DECAY**step) / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _find_feature_indices(feature_hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted feature hashes that occur in `terms`."""
    if not len(feature_hashes):
        return np.empty(0, np.int64)
    terms = distinct(terms)
    indices = np.searchsorted(feature_hashes, terms)
    return indices[feature_hashes.take(indices, mode="clip") == terms]


def _sample_hash(column: Column | str = "text") -> Column:
    return shiftrightunsigned(xxhash64(column), 64 - SAMPLE_HASH_BITS)


def _sample_bottom_k(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the rows whose hash is among the `k` smallest distinct hashes."""
    hashes = materialize(df.select(hash_col.alias("draw")))
    # Prefilter hashes far above the expected cutoff to keep the input of the final bottom-k task small.
    fraction = min(
        1.0,
        2 * (k + 100) / max(hashes.agg(approx_count_distinct("draw")).first()[0], 1),
    )
    bottom_k = (
        hashes.filter(col("draw") <= int(fraction * (1 << SAMPLE_HASH_BITS)))
        .distinct()
        .orderBy("draw")
        .limit(k)
    )
    cutoff = bottom_k.agg(F.max("draw")).first()[0]
    discard(hashes)
    return df.filter(hash_col <= lit(cutoff))


def _sample_terms(texts: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to `max_texts` distinct texts and return the hash (`draw`) and distinct `terms` of each."""

    @arrow_udf("array<bigint>")
    def extract_terms(values: pa.Array) -> pa.Array:
        return to_list_array(map(distinct, hash_words(values, STEM_LENGTHS)), np.int64)

    sampled = _sample_bottom_k(
        texts.select(text_or_empty().alias("text")), _sample_hash(), max_texts
    ).distinct()
    return materialize(
        sampled.select(
            _sample_hash().alias("draw"), extract_terms("text").alias("terms")
        )
    )


def count_terms(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return each `term`'s document frequency across all distinct texts (`seen`) and unconfirmed ones (`others`).

    `terms` holds sorted hashes; those that never occur are omitted. Input rows have a `text`, its number
    of `copies` and a `confirmed` flag. Each task pre-aggregates to one row per term.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(terms)))
        for batch in batches:
            rows = zip(
                hash_words(batch["text"], STEM_LENGTHS),
                batch["copies"].tolist(),
                batch["confirmed"].tolist(),
            )
            for hashes, num_copies, is_positive in rows:
                counts[int(is_positive)][_find_feature_indices(terms, hashes)] += (
                    1 / num_copies
                )
        present = counts.any(axis=0)
        yield pa.record_batch(
            {
                "term": terms[present],
                "seen": counts.sum(axis=0)[present],
                "others": counts[0, present],
            }
        )

    partial_counts = texts.select("text", "copies", "confirmed").mapInArrow(
        count_partition, "term bigint, seen double, others double"
    )
    return partial_counts.groupBy("term").agg(
        *(F.round(F.sum(name)).alias(name) for name in ("seen", "others"))
    )


def _select_features(
    positives: DataFrame,
    texts: DataFrame,
    text_counts: DataFrame,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the sorted hashes of the top terms by a G-test of positive texts against all others."""
    hits, others = col("hits"), col("others")
    positive_counts = (
        positives.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("hits"))
    )
    vocabulary = materialize(
        positive_counts.filter(hits > 1)
        .orderBy(desc("hits"), "term")
        .limit(config.max_terms)
    )

    flagged = text_counts.join(
        broadcast(positives.select("draw", lit(True).alias("confirmed"))),
        "draw",
        "left",
    )
    num_unlabelled, num_overlapping = flagged.agg(
        count("*"), count("confirmed")
    ).first()
    positive_or_duplicate = materialize(
        flagged.filter(col("confirmed") | (col("copies") > 1))
    )
    corpus = skew_aware_join(texts, positive_or_duplicate, ["draw"], "left").fillna(
        {"copies": 1, "confirmed": False}
    )
    corpus_counts = count_terms(
        corpus, np.sort(vocabulary.select("term").toArrow()["term"].to_numpy())
    )

    num_positives = positives.count()
    expected_rate = num_positives / (
        num_positives + num_unlabelled - num_overlapping + 1
    )
    log_likelihood_ratio = hits * log(
        hits / (hits + others) / expected_rate
    ) + others * log(greatest(others, lit(1)) / (hits + others) / (1 - expected_rate))
    meets_min_precision = (
        prior * hits / num_positives
        >= config.min_precision * col("seen") / num_unlabelled
    )
    term_stats = (
        vocabulary.join(corpus_counts, "term", "left")
        .fillna(0)
        .withColumn("evidence", log_likelihood_ratio)
    )
    candidates = term_stats.filter(
        meets_min_precision & (col("evidence") >= config.min_evidence)
    )
    return np.sort(
        candidates.orderBy(desc("evidence"), "term")
        .limit(config.max_cues)
        .toArrow()["term"]
        .to_numpy()
    )


def _fit_feature_weights(
    feature_hashes: np.ndarray,
    positives: pa.ListArray,
    texts: DataFrame,
    num_blocks: int,
    prior: float,
    steps: int,
) -> ToxicityModel:
    """Fit one model per block and average them. Texts with identical features are aggregated to one row per block."""

    @arrow_udf("array<int>")
    def extract_features(values: pa.Array) -> pa.Array:
        return to_list_array(
            (
                _find_feature_indices(feature_hashes, terms)
                for terms in hash_words(values, STEM_LENGTHS)
            ),
            np.int32,
        )

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("first")
        unlabelled = block["cues"].combine_chunks().cast(positives.type)
        counts = block["texts"].to_numpy()
        parameters = np.append(
            *minimise_risk(
                positives, unlabelled, len(feature_hashes), prior, steps, counts
            )
        )
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    deduplicated = texts.select(
        "draw", extract_features("text").alias("cues")
    ).distinct()
    grouped = deduplicated.groupBy((col("draw") % num_blocks).alias("block"), "cues")
    feature_sets = grouped.agg(count("*").alias("texts"), F.min("draw").alias("first"))
    block_parameters = feature_sets.groupBy("block").applyInArrow(
        fit_block, "place bigint, value double"
    )
    # Decimal addition is order-independent, so reruns produce the same model.
    mean = avg(col("value").cast("decimal(20, 10)")).cast("double").alias("value")
    parameters = (
        block_parameters.groupBy("place")
        .agg(mean)
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return ToxicityModel(feature_hashes, parameters[:-1], float(parameters[-1]))


def _collect_feature_indices(
    sample: DataFrame, feature_hashes: np.ndarray
) -> pa.ListArray:
    @arrow_udf("array<int>")
    def extract_features(term_lists: pa.Array) -> pa.Array:
        return to_list_array(
            (
                _find_feature_indices(feature_hashes, terms.values.to_numpy())
                for terms in term_lists
            ),
            np.int32,
        )

    return (
        sample.select("draw", extract_features("terms").alias("cues"))
        .toArrow()
        .sort_by("draw")["cues"]
        .combine_chunks()
    )
