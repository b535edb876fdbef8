"""Tests for quality filtering: line-level rules, document thresholds, and metrics against a Python reference."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import (
    WORD_PATTERN,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    sort_rows,
    uses_only_efficient_operators,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.quality import QualityRules, assess_quality, filter_quality_documents
from tickloom.llm.queries import quality_verdicts

LINE_CASES = {
    "A plain sentence stays.": None,
    'She said "so it does."': None,
    "A whole sentence. And one that is cut": None,
    "これは文です。": None,
    "   ": None,
    "no sentence ends here": "punctuation",
    "Win$$$ big### now***.": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots.": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    f"A long line may well discuss a privacy policy. {make_prose(0, 20)}": None,
}


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_removes_failing_lines_and_reports_matching_rule(spark):
    row = assess_quality(documents(spark, ["\n".join(LINE_CASES)])).first()
    assert list(map(tuple, row.removed_lines)) == [
        (i, rule) for i, rule in enumerate(LINE_CASES.values()) if rule
    ]
    assert row.clean_text == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )
    assert row.n_lost_words == sum(
        len(line.split()) for line, rule in LINE_CASES.items() if rule
    )


def test_values_exactly_at_threshold_pass(spark):
    def make_unpunctuated_text(num_words):
        return make_prose(1, num_words).replace(".", "")

    texts = [
        make_prose(0, 50),
        make_prose(0, 49),
        f"{make_prose(0, 70)}\n{make_unpunctuated_text(30)}",
        f"{make_prose(0, 69)}\n{make_unpunctuated_text(31)}",
    ]
    texts += [
        f"{make_prose(0, 25)} {make_prose(0, 25)} {make_prose(1, extra_words)}"
        for extra_words in (50, 49)
    ]
    results = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [True, False] * 3
    assert [row.base_failed for row in results] == [
        False,
        True,
        False,
        False,
        False,
        True,
    ]


def test_metrics_match_python_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "𝒳",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, make_prose(0, 100_000), "again " * 100_000]
    rows = [*enumerate(texts), (None, "a b c a b c"), (0, texts[0])]
    result_df = assess_quality(documents(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert sort_rows(result_df.select(columns).collect()) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_filter_removes_failing_lines_and_preserves_columns(spark):
    input_df = with_conflicting_columns(
        documents(spark, [f"Home | News | Sport\n{make_prose(0)}", "too short.", None])
    )
    filtered_df = filter_quality_documents(input_df)
    assert filtered_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
        filtered_df.collect()
    )
    assert [(row.text, row.n_chars) for row in filtered_df.collect()] == [
        (make_prose(0), len(make_prose(0)))
    ]
    assert assess_quality(input_df).filter("doc_id = 0").first().kept is True
    assert filter_quality_documents(input_df.limit(0)).isEmpty()


def test_supports_custom_and_empty_phrase_lists(spark):
    rules = QualityRules(
        navigation_labels=(), boilerplate_phrases=("made (up)? phrase",)
    )
    row = assess_quality(
        documents(spark, ["Home.\nA made (up)? phrase here."]), rules
    ).first()
    assert row.clean_text == "Home."


def test_rules_are_evaluated_once_without_python_udfs(spark):
    filtered_df = filter_quality_documents(documents(spark, [make_prose(0)]))
    assert (
        uses_only_efficient_operators(filtered_df)
        and get_executed_plan(filtered_df).count("xxhash64(") == 1
    )


def test_quality_verdicts_match_sample_labels(spark, sample_market):
    labels_df = spark.read.parquet(f"{sample_market}/labels.parquet")
    labeled_df = (
        quality_verdicts(spark, sample_market)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.05
