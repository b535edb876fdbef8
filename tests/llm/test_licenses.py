"""Test license scans against exact shingle containment computed for every document and template pair."""

import random
import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    uses_only_efficient_operators,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm import licenses
from tickloom.llm.license_templates import TEMPLATES, load_common_templates
from tickloom.llm.licenses import LSHConfig, scan_licenses


def shingles(text, length=None):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    length = length or min(len(words), 5)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_license_matches(rows):
    for license_name, template_name, text in TEMPLATES:
        template_shingles = set(shingles(text))
        length = len(min(template_shingles))
        for doc_id, document in rows:
            doc_shingles = shingles(document, length)
            positions = [
                position
                for position, shingle in enumerate(doc_shingles)
                if shingle in template_shingles
            ]
            if (
                containment := len(template_shingles.intersection(doc_shingles))
                / len(template_shingles)
            ) >= 0.8:
                yield doc_id, license_name, template_name, containment, positions[
                    0
                ], positions[-1] + length


def make_license_documents():
    rng = random.Random(0)
    for index, (_, _, text) in enumerate(TEMPLATES * 4):
        words = text.upper().split()
        for _ in range(index // len(TEMPLATES)):
            words[rng.randrange(len(words))] = "edited"
        yield f"{make_prose(index, 1 + index % 9)} {' '.join(words)}" + f"\n{make_prose(-index)}" * (
            index % 2
        )


@pytest.mark.parametrize(
    "banding",
    [LSHConfig(), LSHConfig(stride=2, rows_per_band=2)],
    ids=["default", "two rows"],
)
def test_matches_equal_brute_force(spark, banding):
    long_text = f"{make_prose(1, 60_000)} All rights reserved"
    rows = [
        *enumerate([*make_license_documents(), *EDGE_CASE_TEXTS, long_text]),
        *[(None, "CC BY 4.0")] * 2,
        (0, "CC BY-ND 4.0"),
    ]
    matches_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)),
        load_common_templates(spark),
        banding=banding,
    )
    expected = sort_rows(brute_force_license_matches(rows))
    assert sort_rows(matches_df.collect()) == expected and any(
        row[3] < 1 for row in expected
    )
    assert uses_only_efficient_operators(matches_df)


def test_handles_edge_case_templates_and_match_at_threshold_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_ROWS", 0)
    template_rows = [("A", "nine", "a b c d e f g h i")] * 2 + [
        (None, None, "Copyleft"),
        ("B", "x", None),
        ("C", "x", "!"),
    ]
    templates_df = spark.createDataFrame(
        template_rows, "license string, template string, text string"
    )
    matches_df = scan_licenses(
        documents(spark, ["a b c d e f g h", "a b c d e f g", "so, COPYLEFT!"]),
        templates_df,
    )
    assert sort_rows(matches_df.collect()) == [
        (0, "A", "nine", 0.8, 0, 8),
        (2, None, None, 1.0, 1, 2),
    ]


@pytest.mark.parametrize(
    "filter_rows", [licenses.FILTER_ROWS, 1], ids=["sparse filter", "full filter"]
)
def test_salted_joins_preserve_matches_for_common_notices_and_duplicate_rows(
    spark, monkeypatch, short_segments, filter_rows
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(licenses, "FILTER_ROWS", filter_rows)
    common_notice_texts = [
        f"{make_prose(seed, 9)} All rights reserved" for seed in range(40)
    ]
    rows = [
        *enumerate([*make_license_documents(), *common_notice_texts, *EDGE_CASE_TEXTS]),
        *[(None, "CC BY 4.0")] * 60,
    ]
    matches_df = scan_licenses(documents(spark, rows), load_common_templates(spark))
    assert sort_rows(matches_df.collect()) == sort_rows(
        brute_force_license_matches(rows)
    )
    assert uses_only_efficient_operators(matches_df)


def test_empty_inputs_return_no_matches(spark):
    assert scan_licenses(documents(spark, []), load_common_templates(spark)).isEmpty()
    assert scan_licenses(
        documents(spark, ["All rights reserved"]), load_common_templates(spark).limit(0)
    ).isEmpty()


@pytest.mark.parametrize(
    ("words", "shingle_count", "similarity"),
    [(3, 1, 1 / 6), (5, 1, 1 / 2), (104, 100, 1 / 2)],
)
def test_band_count_is_minimum_that_guarantees_recall(words, shingle_count, similarity):
    bands = LSHConfig(recall=0.999).bands_for(words, gram_words=3)
    assert (
        shingle_count * (1 - similarity) ** bands
        <= 0.001
        < shingle_count * (1 - similarity) ** (bands - 1)
    )
