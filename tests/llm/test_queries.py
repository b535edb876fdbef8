"""Tests for the built-in queries on the sample tables, checked against SQL or Python reference implementations."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    reference_simhash,
)
from tickloom.llm import queries, queries_sql
from tickloom.llm.pii_rules import find_rule_spans
from tickloom.llm.tables import BENCHMARK, DOCUMENTS

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def texts(sample_market):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(DOCUMENTS.path(sample_market)).to_pylist()
    }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_market, query):
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, BENCHMARK):
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{table.path(sample_market)}'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_rows_equal(
        query(spark, sample_market).select(expected.column_names), expected
    )


def test_near_duplicates_match_brute_force(spark, sample_market, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints.values(),
        find_pairs_within_distance(list(fingerprints.values()), 3),
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_market), expected)


def test_pii_counts_and_digest_match_rule_spans(spark, sample_market, texts):
    pii_types = queries.COUNTED_PII_TYPES
    rows = queries.personal_data(spark, sample_market).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(
            (
                span
                for span in find_rule_spans(texts[row.doc_id])
                if span[2] in pii_types
            ),
            key=lambda span: span[0],
        )
        serialized_spans = [
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{pii_type}"] for pii_type in pii_types] == [
            sum(span[2] == pii_type for span in spans) for pii_type in pii_types
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_shards_contain_every_document(spark, sample_market, texts):
    shards_df = queries.shuffled_shards(spark, sample_market)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(shards_df.collect(), queries.NUM_SHARDS)


def test_detects_every_license_notice(spark, sample_market, texts):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_notice["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    expected = [
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for notice, license_id in license_by_notice.items()
        if notice in text
    ]
    assert_rows_equal(
        queries.license_matches(spark, sample_market).select("doc_id", "license"),
        expected,
    )
