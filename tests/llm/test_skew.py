"""Tests for skew handling when one duplicated row makes up a third of the corpus. The email address is fictitious."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.expressions import document_key
from tickloom.llm.pii import redact_personal_data
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.skew import plan_document_salts

NUM_COPIES = 60
DUPLICATE_DOCUMENT = (None, "Write to nobody@example.com today.")
UNIQUE_DOCUMENTS = [
    (doc_id, make_prose(doc_id, 20)) for doc_id in range(2 * NUM_COPIES)
]


@pytest.fixture
def corpus(spark, short_segments):
    df = documents(
        spark, [*UNIQUE_DOCUMENTS, *[DUPLICATE_DOCUMENT] * NUM_COPIES]
    ).repartition(12)
    return with_conflicting_columns(df).withColumns(
        {"lanes": F.lit("mine"), "key_hash": F.lit("mine")}
    )


def test_duplicate_rows_are_spread_across_salts(corpus):
    salted_df = plan_document_salts(corpus).deal(
        corpus.select(document_key().alias("document"))
    )
    assert (
        salted_df.groupBy("document", "lane").count().agg(F.max("count")).first()[0]
        <= NUM_COPIES / 2
    )
    assert plan_document_salts(corpus.filter("doc_id IS NOT NULL")).crowded is None


def test_deduplication_keeps_one_row_across_salts(corpus):
    deduplicated_rows = drop_near_duplicates(corpus).collect()
    assert sort_rows((row.doc_id, row.text) for row in deduplicated_rows) == sort_rows(
        [*UNIQUE_DOCUMENTS, DUPLICATE_DOCUMENT]
    )
    assert preserves_conflicting_columns(deduplicated_rows)


def test_duplicate_rows_are_redacted_across_salts(corpus):
    redacted_rows = redact_personal_data(corpus).collect()
    expected = [*UNIQUE_DOCUMENTS, *[(None, "Write to [EMAIL] today.")] * NUM_COPIES]
    assert sort_rows((row.doc_id, row.text) for row in redacted_rows) == sort_rows(
        expected
    )
    assert preserves_conflicting_columns(redacted_rows)
