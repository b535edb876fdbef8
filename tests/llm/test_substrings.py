"""Tests for substring deduplication, checked against a brute-force index of all word n-grams."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    WORD_PATTERN,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    sort_rows,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm import substrings
from tickloom.llm.substrings import count_min_estimates, remove_repeated_passages
from tickloom.llm.tables import DOCUMENTS


def brute_force_substring_dedup(rows, ngram_size):
    tokenized_docs = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    ]

    def get_ngrams(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                tuple(words[i : i + ngram_size])
                for i in range(len(words) - ngram_size + 1)
            ]
        )

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        min_doc_ids.update(
            {
                ngram: min(min_doc_ids.get(ngram, doc_id), doc_id)
                for ngram in get_ngrams(doc_id, words)
            }
        )
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, words))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, rows, ngram_size, **options):
    result_rows = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), ngram_size, **options
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, WORD_PATTERN.findall(row.text or ""))
        for row in result_rows
    )
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, ngram_size))


def make_overlapping_documents():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "é", "c\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    return [
        (rng.choice([None, *range(-50, 100)]), text)
        for text in [*texts, *EDGE_CASE_TEXTS, *texts[:5]]
    ]


@pytest.mark.parametrize("length", [1, 5])
def test_removal_matches_brute_force_with_null_and_duplicate_ids(spark, length):
    assert_equals_brute_force(spark, make_overlapping_documents(), length)


def test_sketch_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COUNTERS_PER_WINDOW", 1)
    assert_equals_brute_force(spark, make_overlapping_documents(), 6)


def test_handles_long_texts_and_heavily_duplicated_row(spark):
    rows = [
        (1, make_prose(0, 60_000)),
        (2, make_prose(0, 60_000)[200_000:]),
        (3, "so " * 9000),
        (4, "so " * 50),
        (5, "so " * 49),
    ]
    assert_equals_brute_force(
        spark, [*rows, *[(6, make_prose(0, 90))] * 600], 50, bucket_bytes=100_000
    )


def test_preserves_text_around_removed_passages(spark):
    result_df = remove_repeated_passages(
        documents(spark, ["b c d", "a\tb c\nd  é b c d", None]), 3
    ).orderBy("doc_id")
    assert result_df.select("text", "removed").collect() == [
        ("b c d", []),
        ("a\t  é ", [(1, 4), (5, 8)]),
        (None, []),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(-(2**31), 2**31, 50_000).astype(np.int32)
    keys = np.concatenate([keys, keys[:5000], keys[:100]])
    count_by_key = Counter(keys.tolist())
    exact_counts = np.array([count_by_key[key] for key in keys.tolist()])
    assert (count_min_estimates(keys, width=1000) >= exact_counts).all() and (
        count_min_estimates(keys) >= exact_counts
    ).all()
    assert (count_min_estimates(keys) > exact_counts).mean() < 0.01


def test_all_three_passes_share_one_scan_and_shuffle(spark, sample_market):
    plan = get_executed_plan(
        remove_repeated_passages(DOCUMENTS.read(spark, sample_market))
    )
    assert len(re.findall("FileScan", plan)) == 1 and plan.count("ReusedExchange") == 2
