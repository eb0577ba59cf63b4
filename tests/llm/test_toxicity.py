from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from facetwire.llm.toxicity import (
    STEM_LENGTHS,
    TrainingConfig,
    count_terms,
    drop_toxic,
    fit_from_labels,
    fit_toxicity,
    minimise_risk,
    score_toxicity,
)
from facetwire.llm.words import hash_words
from tests.llm.corpus import (
    make_toxic_text,
    make_df,
    make_text,
    records,
    with_conflicting_columns,
)

CORPUS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 5 == 0 else make_text(doc_id))
    for doc_id in range(1000)
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a third of the toxic texts labelled positive and no negative labels.

    Duplicates of a single toxic text make up half of the corpus.
    """
    corpus = make_df(spark, CORPUS + [CORPUS[0]] * 1000 + [(None, None), (None, "")])
    return fit_toxicity(
        make_df(spark, CORPUS[::15]),
        with_conflicting_columns(corpus, "terms"),
        0.2,
        TrainingConfig(texts_per_block=400),
    )


def test_classifies_unseen_texts(spark, model):
    unseen_rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id % 2 else make_text(doc_id))
        for doc_id in range(5000, 5200)
    ]
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in records(score_toxicity(make_df(spark, unseen_rows), model))
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    long_text = make_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} zork zlag"),
        (None, "zork zib"),
        (None, "zork zib"),
    ]
    documents = with_conflicting_columns(make_df(spark, rows), "score", "PREDICTED")
    scored_rows = records(score_toxicity(documents, model).drop("text"))
    assert [row["predicted"] for row in scored_rows] == [0, 0, 0, 1, 1, 1]
    assert all(
        0 <= row["score"] <= 1 and row["a.b"] == row["row"] == "given"
        for row in scored_rows
    )
    non_toxic_rows = records(drop_toxic(documents, model))
    assert [(row["doc_id"], row["score"]) for row in non_toxic_rows] == [
        (1, "given"),
        (2, "given"),
        (3, "given"),
    ]
    assert score_toxicity(make_df(spark, []), model).isEmpty()


def test_handles_null_duplicate_and_conflicting_labels(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (5, 0),
        (301, None),
        (None, 1),
    ]
    documents = with_conflicting_columns(make_df(spark, CORPUS), "toxic")
    fitted_model = fit_from_labels(
        documents, make_df(spark, labels, LABELS_SCHEMA), TrainingConfig(max_labels=250)
    )
    assert {row["doc_id"] for row in records(drop_toxic(documents, fitted_model))} == {
        n for n in range(1000) if n % 5
    }


def test_scores_are_zero_without_positive_labels(spark):
    documents = make_df(spark, CORPUS[:20])
    fitted_model = fit_from_labels(documents, make_df(spark, [], LABELS_SCHEMA))
    assert {
        row["score"] for row in records(score_toxicity(documents, fitted_model))
    } == {0.0}


def test_single_positive_or_empty_corpus_drops_no_rows(spark):
    documents = make_df(spark, CORPUS[:20])
    assert (
        drop_toxic(
            documents, fit_toxicity(make_df(spark, CORPUS[:1]), documents, 0.2)
        ).count()
        == 20
    )
    assert (
        drop_toxic(documents, fit_toxicity(documents, make_df(spark, []), 0.2)).count()
        == 20
    )


def test_counts_terms_once_per_distinct_text(spark):
    texts = [text for _, text in CORPUS[:200]] + [""]
    rows = [
        (text, 1 + i % 7, i < 30)
        for i, text in enumerate(texts)
        for _ in range(1 + i % 7)
    ]
    term_sets = [
        set(hashes.tolist()) for hashes in hash_words(pa.array(texts), STEM_LENGTHS)
    ]
    doc_freq, unlabelled_doc_freq = (
        Counter(term for terms in subset for term in terms)
        for subset in (term_sets, term_sets[30:])
    )
    selected_terms = sorted(doc_freq)[::3]
    corpus = make_df(
        spark, rows, "text string, copies bigint, confirmed boolean"
    ).repartition(3)
    term_counts = records(count_terms(corpus, np.array(selected_terms)).orderBy("term"))
    assert term_counts == [
        {"term": term, "seen": doc_freq[term], "others": unlabelled_doc_freq[term]}
        for term in selected_terms
    ]


def test_model_is_invariant_to_partitioning_duplicates_and_join_strategy(
    spark, model, as_if_large
):
    corpus = make_df(
        spark, CORPUS[::-1] + [CORPUS[1]] * 300 + [(None, None)]
    ).repartition(5)
    refitted_model = fit_toxicity(
        make_df(spark, CORPUS[::15]), corpus, 0.2, TrainingConfig(texts_per_block=400)
    )
    assert (
        list(refitted_model.cues),
        list(refitted_model.weights),
        refitted_model.bias,
    ) == (list(model.cues), list(model.weights), model.bias)


def test_detects_unseen_forms_of_known_stem(spark):
    # A synthetic toxic word, with a different suffix in each text.
    corpus = [
        (doc_id, make_text(doc_id) + f" zork{doc_id}" * (doc_id % 5 == 0))
        for doc_id in range(600)
    ]
    fitted_model = fit_toxicity(
        make_df(spark, corpus[::15]), make_df(spark, corpus), 0.2
    )
    unseen_df = make_df(spark, [(1, f"{make_text(701)} zorkish"), (2, make_text(702))])
    assert [row["doc_id"] for row in records(drop_toxic(unseen_df, fitted_model))] == [
        2
    ]


def test_sample_weights_are_equivalent_to_repeated_samples():
    positives = pa.array([[0], [0, 1]] * 5)
    unlabelled = [[0], [0, 1], [], [1]]
    repeated_fit = minimise_risk(
        positives, pa.array(unlabelled[:2] * 5 + unlabelled[2:] * 45), 2, 0.1, 30
    )
    weighted_fit = minimise_risk(
        positives, pa.array(unlabelled), 2, 0.1, 30, np.array([5, 5, 45, 45])
    )
    assert np.append(*weighted_fit) == pytest.approx(np.append(*repeated_fit))


def test_unlabelled_positives_are_not_learned_as_negatives():
    # Feature 0 identifies the 10% of texts that are toxic. Feature 1 appears in half of each class.
    positives = pa.array([[0], [0, 1]] * 5)
    unlabelled = pa.array([[0], [0, 1]] * 50 + [[], [1]] * 450)
    weights, bias = minimise_risk(
        positives, unlabelled, features=2, prior=0.1, steps=500
    )
    scores = 1 / (1 + np.exp(-(weights + bias)))
    assert scores[0] > 0.95 and scores[1] < 0.05


def test_training_avoids_negative_risk_from_overfitting_positives():
    # Only labelled positives have feature 0, so raising its weight would push the uncorrected risk estimate below zero.
    weights, bias = minimise_risk(
        pa.array([[0]] * 10), pa.array([[1]] * 100), features=2, prior=0.3, steps=500
    )
    positive_score, unlabelled_score = 1 / (1 + np.exp(-(weights + bias)))
    assert unlabelled_score - 0.3 * positive_score > -0.03
