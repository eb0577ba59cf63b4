from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from facetwire.llm.tables import SCHEMAS
from facetwire.scratch import materialize
from tests.llm.corpus import (
    make_toxic_text,
    make_arrow_table,
    make_df,
    make_text,
    records,
    with_conflicting_columns,
)

QUESTION = make_text(9000, 30)
TOXIC_IDS = set(range(0, 600, 6))
TEXTS = [
    *(
        (doc_id, make_toxic_text(doc_id) if doc_id in TOXIC_IDS else make_text(doc_id))
        for doc_id in range(600)
    ),
    (1, make_text(1)),
    (700, make_text(2).replace(" ", "\n")),
    (701, f"{make_text(701)} {QUESTION}"),
    (702, None),
    (703, ""),
    (None, make_text(704)),
    (705, make_text(705, 20_000)),
]
SOURCES = ("web", "web", "books", None)
DOCUMENTS = [
    (doc_id, text, None, SOURCES[i % 4], None) for i, (doc_id, text) in enumerate(TEXTS)
]


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(doc_id, None, int(doc_id in TOXIC_IDS)) for doc_id in range(400)]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, QUESTION)])
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS, SCHEMAS["documents"]),
        "score",
        "size",
        "copies",
        "target",
        "slot",
    )
    input_columns = docs.columns
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_columns or name == "sharding"
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in records(docs.select("doc_id")))
        )

    non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert non_toxic == Counter(
        doc_id for doc_id, _ in TEXTS if doc_id not in TOXIC_IDS
    )
    assert deduplicated == non_toxic - Counter([1, 700, 703])
    assert decontaminated == deduplicated - Counter([701])
    word_counts = {doc_id: len((text or "").split()) for doc_id, text in TEXTS}
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sum(map(word_counts.get, mixed.elements())) == pytest.approx(
        1.5 * sum(map(word_counts.get, decontaminated)), abs=10_100
    )
    assert (
        sharded == mixed
        and docs.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_input_returns_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
