from __future__ import annotations

import random

import pyarrow as pa
import pytest

from facetwire.llm.alignment import align_pairs
from facetwire.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.compare import to_multiset
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = make_text(1, 40)
ESSAY = make_text(2, 1000)
POPULAR = make_text(3, 30)
TEMPLATE = make_text(4, 20)
BENCHMARK = [
    (1, QUESTION),
    (2, ESSAY),
    (3, POPULAR),
    (3, POPULAR),
    (9, QUESTION.upper()),
    (4, None),
    (5, ""),
    (6, "ba de"),
    (None, make_text(5, 6)),
    *((100 + i, f"{TEMPLATE} {make_text(100 + i, 20)}") for i in range(20)),
]


def reference_alignment_score(item: list, text: list) -> int:
    row, best = [0] * (len(text) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == text_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best = max(best, *row)
    return best


def perturb_text(text: str) -> str:
    """Edit every fifth word, cycling through substitution, deletion and insertion."""
    edits = {4: "changed", 9: "", 14: "{} added"}
    return " ".join(
        edits.get(i % 15, "{}").format(word) for i, word in enumerate(text.split())
    )


def inside(passage: str, before: int = 100) -> str:
    return f"{make_text(50, before)}\n{passage}\n{make_text(51, 100)}"


def test_alignments_match_reference_implementation():
    rng = random.Random(0)
    items, texts = (
        [rng.choices(range(-2, 3), k=rng.randint(0, max_len)) for _ in range(700)]
        for max_len in (12, 25)
    )
    alignments = align_pairs(
        pa.array(items, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.int32()))
    )
    for item, text, score, start, end in zip(items, texts, *alignments):
        assert (
            score
            == reference_alignment_score(item, text)
            == reference_alignment_score(item, text[start:end])
        )


def test_flags_only_contaminated_documents(spark, either_size):
    cases = [
        (1, inside(QUESTION), 1),
        (2, inside(QUESTION.title().replace(" ", ", ")), 1),
        (3, inside(perturb_text(QUESTION)), 1),
        (4, inside(" ".join(ESSAY.split()[980:])), 2),
        (5, inside(QUESTION, before=100_000), 1),
        (6, f"{POPULAR} {QUESTION} " * 50, 1),
        (7, inside(perturb_text(POPULAR)), 3),
        (8, inside(f"{TEMPLATE} {make_text(105, 20)}"), 105),
        (None, QUESTION, 1),
        *((9, inside(POPULAR), 3) for _ in range(60)),
        (9, make_text(60), None),
        (20, inside(" ".join(QUESTION.split()[:7])), None),
        (21, inside(" ".join(sorted(QUESTION.split()))), None),
        (22, inside(TEMPLATE), 100),
        (23, "ba de", None),
        (24, None, None),
        (25, "", None),
        (None, make_text(61), None),
    ]
    documents = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases]), "item_id", "contaminated", "words"
    )
    flags = records(
        flag_contamination(
            documents,
            with_conflicting_columns(
                make_df(spark, BENCHMARK, BENCHMARK_SCHEMA), "doc_id", "piece"
            ),
        )
    )
    assert to_multiset(
        (row["doc_id"], row["contaminated"], row["item_id"]) for row in flags
    ) == to_multiset(
        (doc_id, item_id is not None, item_id) for doc_id, _, item_id in cases
    )
    by_id = {row["doc_id"]: row for row in flags}
    assert [by_id[5][name] for name in ("similarity", "start_word", "end_word")] == [
        1.0,
        100_000,
        100_040,
    ]
    assert by_id[3]["alignment_score"] == reference_alignment_score(
        QUESTION.split(), cases[2][1].split()
    )
    assert by_id[6]["leaked_items"] == 2


@pytest.mark.parametrize(
    "verbatim", [[], [QUESTION]], ids=["alone", "beside a verbatim copy"]
)
def test_flags_edited_copies_regardless_of_duplicate_count(spark, verbatim):
    # Synthetic edits: replace every fifth word, or so many words that only one trigram stays intact.
    words = QUESTION.split()
    lightly_edited, heavily_edited = (
        " ".join(
            "changed" if i in edit_positions else word for i, word in enumerate(words)
        )
        for edit_positions in (range(4, 40, 5), range(3, 40, 3))
    )
    copies = [lightly_edited] * 1000 + [heavily_edited] * 1000 + verbatim
    scores = {
        copy: reference_alignment_score(words, inside(copy).split())
        for copy in set(copies)
    }
    flags = flag_contamination(
        make_df(spark, list(enumerate(map(inside, copies)))),
        make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA),
    )
    assert to_multiset(
        flags.select("doc_id", "item_id", "alignment_score")
    ) == to_multiset((doc_id, 1, scores[copy]) for doc_id, copy in enumerate(copies))


def test_shared_passage_counts_as_leak_of_each_item(spark):
    passage = make_text(6, 100)
    passage_items = [(i, f"{passage} {make_text(200 + i, 15)}") for i in range(17)]
    make_variant = f"{make_text(7, 20)} name{{}} {make_text(8, 19)}".format
    benchmark = make_df(
        spark,
        [*passage_items, *((i, make_variant(i)) for i in range(100, 400))],
        BENCHMARK_SCHEMA,
    )
    flags = flag_contamination(
        make_df(
            spark,
            [(1, inside(passage)), (2, inside(make_variant(0))), (3, make_text(60))],
        ),
        benchmark,
    )
    assert to_multiset(
        flags.select("doc_id", "leaked_items", "item_id", "alignment_score")
    ) == to_multiset([(1, 17, 0, 200), (2, 300, 100, 77), (3, 0, None, None)])


def test_prefix_of_long_shared_passage_counts_as_leak_of_each_item(spark):
    benchmark = make_df(
        spark,
        [(i, f"{ESSAY} {make_text(200 + i, 15)}") for i in range(17)],
        BENCHMARK_SCHEMA,
    )
    flags = flag_contamination(
        make_df(spark, [(1, " ".join(ESSAY.split()[:50]))]), benchmark
    )
    assert to_multiset(
        flags.select("leaked_items", "item_id", "alignment_score")
    ) == to_multiset([(17, 0, 100)])


def test_configured_template_alone_is_not_flagged(spark):
    documents = make_df(
        spark, [(1, inside(TEMPLATE)), (2, inside(f"{TEMPLATE} {make_text(105, 20)}"))]
    )
    flags = flag_contamination(
        documents,
        make_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        DecontaminationConfig(templates=(TEMPLATE.upper(),)),
    )
    assert to_multiset(flags.select("doc_id", "item_id", "similarity")) == to_multiset(
        [(1, None, None), (2, 105, 1.0)]
    )


def test_preserves_clean_rows_and_requires_full_match_for_short_items(spark):
    rows = [
        (1, inside(make_text(5, 6))),
        (1, inside(make_text(5, 5))),
        (None, None),
        (None, None),
    ]
    documents = with_conflicting_columns(make_df(spark, rows), "item_id")
    clean_df = drop_contaminated(documents, make_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert clean_df.columns == documents.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(rows[1:])


def test_empty_benchmark_flags_nothing(spark):
    flags = flag_contamination(
        make_df(spark, [(1, QUESTION)]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert to_multiset(flags) == to_multiset(
        [(1, False, 0, None, None, None, None, None)]
    )


def test_empty_corpus_returns_no_flags(spark):
    assert flag_contamination(
        make_df(spark, []), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
