"""Test the corpus pipeline on a synthetic corpus with one case per stage. The email address is fictitious."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.building import write_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.queries import sequence_pieces
from tickloom.llm.tables import BENCHMARK, DOCUMENTS
from tickloom.workspace import store

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="the last stage needs a tokenizer file"
)

CORPUS = [
    (1, f"Home | News | Sport\n{make_prose(1)}"),
    (2, "Home | News | Sport\n" * 30),
    (3, make_prose(3, 3000)),
    (3, make_prose(3, 3000)),
    (4, make_prose(3, 3000) + " Edited."),
    (5, f"{make_prose(5)} {make_prose('question', 20)}"),
    (6, f"{make_prose(6)} Write to nobody@example.com today."),
    (None, make_prose(7)),
    *enumerate(EDGE_CASE_TEXTS, 10),
]
EXPECTED_DOCUMENTS = [
    (1, make_prose(1)),
    (3, make_prose(3, 3000)),
    (6, f"{make_prose(6)} Write to [EMAIL] today."),
    (None, make_prose(7)),
]


def write_input_tables(data_dir, corpus):
    write_table(
        data_dir,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in corpus],
    )
    write_table(
        data_dir, BENCHMARK, [{"item_id": 0, "text": make_prose("question", 20)}]
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir, docs = write_input_tables(tmp_path, []), with_conflicting_columns(
        documents(spark, CORPUS)
    )
    expected_ids_by_stage = [
        [1, 3, 3, 4, 5, 6, None],
        [1, 3, 5, 6, None],
        [1, 3, 6, None],
        [1, 3, 6, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(
            docs.collect()
        )
        assert sorted((row.doc_id for row in docs.collect()), key=str) == expected_ids
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, data_dir).collect()
    } == {1, 3, 6, None}


@pytest.mark.parametrize(
    ("corpus", "final"),
    [(CORPUS, EXPECTED_DOCUMENTS), ([], [])],
    ids=["planted cases", "empty"],
)
def test_run_packs_exactly_the_cleaned_documents(spark, tmp_path, corpus, final):
    def collect_pieces(pieces_df):
        return sort_rows(
            (row.doc_id, row.piece, np.frombuffer(row.ids, "<u4").tolist())
            for row in pieces_df.collect()
        )

    packed_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, corpus))
    assert collect_pieces(packed_df) == collect_pieces(
        sequence_pieces(documents(spark, final))
    )
