"""Test suffix arrays against naive sorting, and contamination matches against a brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    get_longest_matches,
)
from tickloom.llm.suffix_arrays import suffix_array


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_maximal_matches(words, items, window):
    for item_id, text in set(items):
        item_words = tokenize(text)
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                pairs = zip(
                    words[start : start + len(item_words)], item_words[item_start:]
                )
                length = [
                    *(doc_word == item_word for doc_word, item_word in pairs),
                    False,
                ].index(False)
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    yield start, length, item_id, item_start


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=150), st.sampled_from([3, 2**20, 2**40]))
def test_suffix_array_matches_naive_sort(symbols, sentinel):
    symbols = [*symbols, sentinel]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "block_bytes", [10**6, 300], ids=["one block", "several blocks"]
)
def test_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(word_limit):
        return " ".join(
            rng.choices(["a", "A,", "b_", "É", "é"], k=rng.randrange(word_limit))
        )

    items = [
        *((n, make_random_text(20)) for n in range(12)),
        (None, "one"),
        (20, None),
        (21, "?!"),
        *[(22, "b b b b b b")] * 2,
    ]
    rows = [
        *enumerate([*(make_random_text(50) for _ in range(60)), *EDGE_CASE_TEXTS]),
        *[(None, "b " * 30)] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        matches = sort_rows(find_maximal_matches(tokenize(text), items, 4))
        matched_positions = {
            start + offset
            for start, length, _, _ in matches
            for offset in range(length)
        }
        expected.append((doc_id, len(tokenize(text)), matches, len(matched_positions)))
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        4,
        block_bytes,
    )
    actual = (
        (row.doc_id, row.n_words, sort_rows(row.matches), row.n_hit)
        for row in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_finds_longest_match_at_end_of_long_text(spark):
    item_words = make_prose(1, 40).split()
    texts = [
        " ".join(item_words[:12]),
        f"{make_prose(2, 80_000)} {' '.join(item_words[5:])}",
        " ".join(item_words[5:]),
        " ".join(item_words[:9]),
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(7, make_prose(1, 40))])
    )
    assert get_longest_matches(result_df).collect() == [(7, 35, 1, 80_000, 5, 3)]


def test_drops_only_contaminated_documents_without_matching_across_boundaries(spark):
    input_df = with_conflicting_columns(
        documents(spark, ["x a", "b y", "A-b", None]).orderBy("doc_id").coalesce(1)
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, "a b")]))
    assert clean_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
        clean_df.collect()
    )
    assert [row.text for row in clean_df.collect()] == ["x a", "b y", None]
    assert drop_contaminated(input_df, benchmark(spark, [])).count() == 4
    assert drop_contaminated(
        input_df.limit(0), benchmark(spark, [(1, "a b")])
    ).isEmpty()
