"""Test PII rules against reference implementations, and pattern bootstrapping on synthetic data.

All names, addresses, numbers and credentials in this file are fictitious.
"""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.phrase_counts import count_phrases
from tickloom.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from tickloom.llm.pii_rules import find_mentions, find_rule_spans


def digits(match):
    return [int(digit) for digit in match if digit.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "+1",
    "(",
    ")",
    "0000",
    "1.",
    "25",
    "256",
    "4111 1111 ",
    "\n",
]


def find_spans_by_value(spark, texts, **options):
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]: span
        for row in rows
        for span in row.spans
    }


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_implementations(text):
    assert sorted(find_rule_spans(text)) == sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        "1.",
        "a.",
        "@a",
        "+1 ",
        "(",
        "a-",
        'key="',
        "a@b.c ",
        "_",
    ):
        find_mentions(fragment * 50_000 + " 1@")
    assert time.process_time() - start_time < 10


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    seed_texts = [
        f"Do call me at +1 202 555 01{n:02} {make_prose(n, 5)}" for n in range(40)
    ]
    local_numbers = [f"555-01{n:02}" for n in range(6)]
    first_round_texts = [
        f"Or call me at: {number} {make_prose(number, 5)}" for number in local_numbers
    ]
    second_round_texts = [
        f"Pager {number} {make_prose(number * 2, 5)}"
        for number in [*local_numbers, "777 0199"]
    ]
    second_round_texts += [f"Pager +1 202 555 01{n:02}" for n in range(3)]
    spans = find_spans_by_value(
        spark,
        [
            *seed_texts,
            *first_round_texts,
            *second_round_texts,
            "Order 123456 costs 1.250.000",
        ],
    )
    assert {
        (spans[number].kind, spans[number].found_by) for number in local_numbers
    } == {("phone", "me at _")}
    assert (spans["777 0199"].kind, spans["777 0199"].found_by) == ("phone", "pager _")
    assert (
        spans["777 0199"].confidence < spans[local_numbers[0]].confidence < 1
        and len(spans) == 47
    )


def test_learns_no_patterns_from_common_words_ambiguous_contexts_or_duplicates(spark):
    emails = [f"user{n}@example.com" for n in range(10)]
    common_word_texts = [
        *(f"the {email}" for email in emails),
        "the 314159",
        "the cat, the dog, the end. " * 30,
    ]
    ambiguous_texts = [
        *(f"ref {email}" for email in emails[:4]),
        *(f"ref 27182{n}" for n in range(6)),
    ]
    duplicate_texts = [*[f"write to {emails[0]}"] * 50, "write to 161803"]
    assert set(
        find_spans_by_value(
            spark, [*common_word_texts, *ambiguous_texts, *duplicate_texts]
        )
    ) == set(emails)


def test_detects_low_entropy_secret_by_context(spark):
    secrets = [f"{n}abcdefghijklmnopq" for n in range(5)] + ["1111aaaa1111aaaa"]
    spans = find_spans_by_value(
        spark,
        [
            *(f'token = "{secret}"' for secret in secrets),
            'key = "name_of_a_quirky_setting"',
        ],
    )
    assert {value: span.found_by for value, span in spans.items()} == dict(
        zip(secrets, ["rule"] * 5 + ["token _"])
    )


def test_learns_shape_pattern_from_provided_seeds(spark):
    badges = [f"EMP-4{n}21X" for n in range(7)]
    seed_rows = [*((badge, "badge") for badge in badges[:6]), (None, "x")]
    seeds_df = spark.createDataFrame(seed_rows, "value string, kind string")
    spans = find_spans_by_value(
        spark, [f"{make_prose(badge, 4)} {badge}" for badge in badges], seeds=seeds_df
    )
    assert [(spans[badge].kind, spans[badge].found_by) for badge in badges[5:]] == [
        ("badge", "seed"),
        ("badge", "shape:a-x{5}"),
    ]


def test_discovers_unseen_names_from_seeds_and_ignores_other_capitalized_words(spark):
    seed_names = [
        f"{first} {last}"
        for first in ("Ada", "Bo", "Cy", "Di")
        for last in ("Quill", "Rook", "Sedge")
    ]
    unseen_names = ["Émile O'Tarn", "Ивана Брод-Лес"]
    texts = [
        f"Patient {name}'s {make_prose(name, 5)} in Upper Fernmoor"
        for name in seed_names + unseen_names
    ]
    seeds_df = spark.createDataFrame(
        [(name, "name") for name in seed_names], "value string, kind string"
    )
    spans = find_spans_by_value(
        spark, texts, seeds=seeds_df, bootstrap=BootstrapConfig(names=True)
    )
    expected = dict.fromkeys(seed_names, ("name", "seed")) | dict.fromkeys(
        unseen_names, ("name", "patient _")
    )
    assert {
        value: (span.kind, span.found_by) for value, span in spans.items()
    } == expected


def test_name_detection_is_opt_in_and_runs_in_linear_time():
    assert find_mentions("Dear Ada Quill") == []
    assert [
        mention["value"] for mention in find_mentions("Dear Ada Quill", names=True)
    ] == ["Ada Quill", "Dear Ada Quill"]
    start_time = time.process_time()
    for text in (
        *EDGE_CASE_TEXTS,
        *(fragment * 50_000 + "1" for fragment in ("A", "Aa ", "A-", "A'", "Aa1 ")),
    ):
        find_mentions(text, names=True)
    assert time.process_time() - start_time < 10


def test_detection_uses_code_point_offsets_and_preserves_edge_case_rows(spark):
    long_text = f"{make_prose(0, 50_000)} 10.0.0.1"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "𝒳 1.2.3.4@x.org")] * 2,
        (0, long_text),
    ]
    actual = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        *((n, []) for n in range(len(EDGE_CASE_TEXTS))),
        (0, [(len(long_text) - 8, len(long_text), "ip")]),
    ]
    expected += [(None, [(2, 15, "email"), (2, 9, "ip")])] * 2
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.spans]) for row in actual
    ) == sort_rows(expected)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_redaction_replaces_only_pii_spans(spark):
    pii_text = (
        '𝒳 1.2.3.4@x.org paid with 4111-1111-1111-1111, token = "0123456789abcdef0123".'
    )
    input_df = with_conflicting_columns(
        documents(spark, [pii_text, "Nothing here in 2024.", None])
    )
    redacted = redact_personal_data(input_df)
    assert redacted.dtypes == input_df.dtypes and preserves_conflicting_columns(
        redacted := redacted.orderBy("doc_id").collect()
    )
    expected = [
        '𝒳 [EMAIL] paid with [CARD], token = "[SECRET]".',
        "Nothing here in 2024.",
        None,
    ]
    assert [(row.text, row.n_chars) for row in redacted] == [
        (text, text and len(text)) for text in expected
    ]


def test_counts_phrases_within_documents_ignoring_case_and_punctuation(spark):
    phrases_df = spark.createDataFrame(
        [("a",), ("a b",), ("b a b",), ("c",)], "phrase string"
    )
    counts_df = count_phrases(
        phrases_df, documents(spark, ["A b, a-B a", "b", None]).coalesce(1), max_words=3
    )
    assert dict(counts_df.collect()) == {"a": 3, "a b": 2, "b a b": 1, "c": 0}
