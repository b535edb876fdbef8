"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too many words.

All logic uses built-in row-level expressions, so it needs no shuffle and no Python UDFs.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import (
    WHITESPACE_CHARS,
    indices,
    let,
    with_struct_fields,
    with_text,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = f"[.!?…][\"'”’»)\\]]*+(?:[{WHITESPACE_CHARS}]|$)|[。！？؟।]"
MENU_SEPARATOR_PATTERN = "[|›·•]| [>»/] "
REPEATED_PUNCTUATION_PATTERN = "[!?]{2,}"
REPEAT_WINDOW_WORDS = 3

# Link and button labels that count as navigation when they appear alone on a line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "add to cart",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Whitespace other than a space, plus every character used by SYMBOL_PATTERN, MENU_SEPARATOR_PATTERN and
# REPEATED_PUNCTUATION_PATTERN.
_SPECIAL_CHAR_PATTERN = r"[\x09-\x0D#*$%&|<>›·•»/!?]"
# Each n-gram is packed into one sortable integer: its start index in these low bits and a partial hash in the rest.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level thresholds. Document percentages are measured in words."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 30
    max_symbol_percent: int = 10
    max_notice_words: int = 20
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each ``text``, the text with failing lines removed, and a pass/fail result.

    Words are runs of non-whitespace characters, and lines end at a line feed. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by word trigrams that occur more than once);
    - ``base_failed``: the text is too short or too repetitive, regardless of the line-level rules;
    - ``kept``: ``base_failed`` is false, and failing lines contain at most ``max_lost_percent`` of the words;
    - ``n_lost_words``, ``removed_lines`` (zero-based ``line`` and the ``rule`` it violated) and ``clean_text``.

    Each input row produces one output row, so duplicates and null ids are preserved. Null text is treated as empty and
    is not kept. Thresholds are inclusive. Runs in O(n log n) in a text's word count. Other columns pass through,
    unless an added column with the same name replaces them.
    """
    lines = _classify_lines(F.coalesce("text", F.lit("")), rules)
    return with_struct_fields(
        documents, let(lines, lambda classified: _quality_verdict(classified, rules))
    )


def filter_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass :func:`assess_quality`, with their original columns and failing lines removed."""
    passed = assess_quality(
        documents.select(F.struct("*").alias("document"), "text"), rules
    ).filter("kept")
    cleaned = passed.select(
        F.col("document").withField("text", F.col("clean_text")).alias("document")
    )
    return with_text(cleaned.select("document.*"), F.col("text"))


def _quality_verdict(lines: Column, rules: QualityRules) -> Column:
    removed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
    violations = F.transform(
        removed_lines, lambda line: line.dropFields("text", "words", "n_symbols")
    )
    non_blank_lines = F.filter(lines, lambda line: F.size(line.words) > 0).text

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.aggregate(
                lines.n_symbols, F.lit(0), lambda total, count: total + count
            ),
            "n_dup_lines": F.size(non_blank_lines)
            - F.size(F.array_distinct(non_blank_lines)),
            "n_repeat_words": _repeated_word_count(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def build_result(metrics: Column) -> Column:
        n_words = metrics.n_words
        n_lost_words = F.size(F.flatten(removed_lines.words)).cast("long")
        base_failed = (n_words < rules.min_words) | (
            100 * metrics.n_repeat_words > rules.max_repeated_percent * n_words
        )
        return (
            metrics.withField("base_failed", base_failed)
            .withField(
                "kept",
                ~base_failed & (100 * n_lost_words <= rules.max_lost_percent * n_words),
            )
            .withField("n_lost_words", n_lost_words)
            .withField("removed_lines", violations)
            .withField(
                "clean_text",
                F.array_join(
                    F.filter(lines, lambda line: line.rule.isNull()).text, "\n"
                ),
            )
        )

    return let(let(F.flatten(lines.words), compute_metrics), build_result)


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    def process_line(line: Column, index: Column) -> Column:
        # Fast path: most lines have only words, spaces and plain punctuation, so one regex check avoids several more.
        is_plain = ~line.rlike(_SPECIAL_CHAR_PATTERN)
        fast_path = F.struct(
            F.array_remove(F.split(line, " "), "").alias("words"),
            F.lit(True).alias("is_plain"),
        )
        slow_path = F.struct(
            extract_words(line).alias("words"), F.lit(False).alias("is_plain")
        )
        return let(
            F.when(is_plain, fast_path).otherwise(slow_path),
            lambda parsed: classify_line(line, index, parsed),
        )

    def classify_line(line: Column, index: Column, parsed: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.when(parsed.is_plain, 0).otherwise(
                F.regexp_count(line, F.lit(pattern))
            )

        rule = _first_violated_rule(line, F.size(parsed.words), count_matches, rules)
        fields = {
            "line": index,
            "rule": rule,
            "text": line,
            "words": parsed.words,
            "n_symbols": count_matches(SYMBOL_PATTERN),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(F.split(text, "\n"), process_line)


def _first_violated_rule(
    line: Column,
    n_words: Column,
    count_matches: Callable[[str], Column],
    rules: QualityRules,
) -> Column:
    """Return the first rule a line violates, or null. A line truncated after a full sentence still counts as prose."""
    is_short = n_words <= rules.max_notice_words
    is_menu = count_matches(MENU_SEPARATOR_PATTERN) >= F.greatest(F.lit(2), n_words / 5)
    is_label = is_short & line.rlike(
        f"(?i)^\\PL*+{_alternation_regex(rules.navigation_labels)}\\PL*+$"
    )
    is_boilerplate = is_short & line.rlike(
        f"(?i)\\b{_alternation_regex(rules.boilerplate_phrases)}\\b"
    )
    has_excess_symbols = 100 * count_matches(SYMBOL_PATTERN).cast(
        "long"
    ) > rules.max_symbol_percent * F.length(line).cast("long")
    has_excess_punctuation = count_matches(REPEATED_PUNCTUATION_PATTERN) >= F.greatest(
        F.lit(2), n_words / 4
    )
    return (
        F.when(n_words == 0, None)
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~(line.endswith(".") | line.rlike(SENTENCE_END_PATTERN))
            | has_excess_symbols
            | has_excess_punctuation,
            "punctuation",
        )
    )


def _alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _repeated_word_count(words: Column) -> Column:
    """Count words covered by repeated n-grams. Candidates are found by sorting hashes and verified by sorting text."""
    start_mask = 2**_START_BITS - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.xxhash64(*get_ngram(start)).bitwiseAND(~start_mask).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(start_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_ngrams = F.transform(
        indices(F.size(words) - (REPEAT_WINDOW_WORDS - 1)), pack_ngram
    )
    candidates = _find_duplicates(
        packed_ngrams, lambda packed: F.shiftright(packed, _START_BITS)
    )
    starts = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda candidate: candidate.phrase
    ).start
    spans = F.transform(
        starts,
        lambda start: F.array(
            *(start + offset for offset in range(REPEAT_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(spans)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. Sorting the items must also sort their keys."""

    def filter_duplicates(ordered: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(ordered, index - 1))) | (
                key(item) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
