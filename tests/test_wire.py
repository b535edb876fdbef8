"""Tests for parsing feed lines. The malformed lines are synthetic test data."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import (
    START_TIME_MS,
    at,
    write_feed_file,
    make_feed_lines_df,
    epoch_ms_at,
    quote,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tickloom.catalog import ANALYSES, RULES
from tickloom.functions.clock import TEN_MINUTE_WINDOWS
from tickloom.functions.wire import QuoteRule
from tickloom.operators.feed_quality import strict_feed_check, wire_key_profile
from tickloom.operators.quotes import (
    DROP,
    find_invalid_lines,
    parse_per_rule,
    parse_ticks,
    parse_volumes,
)
from tickloom.sources.feed import read_feed

VALID_QUOTE_JSON = json.dumps(quote("A", open="1", close="2", volume="3"))


def get_errors_by_line(spark, lines):
    errors = find_invalid_lines(make_feed_lines_df(spark, lines)).select(
        "line_text", F.inline("faults")
    )
    return {
        text: (quote_no, reason) for text, quote_no, reason in to_sorted_rows(errors)
    }


def test_line_must_be_a_valid_json_array_of_objects_or_nulls(spark):
    malformed_lines = [
        "oops",
        "null",
        VALID_QUOTE_JSON,
        f"[{VALID_QUOTE_JSON}",
        f"[{VALID_QUOTE_JSON},]",
        f"[{VALID_QUOTE_JSON}] trailing",
        f"[{VALID_QUOTE_JSON}]]",
        f"[{VALID_QUOTE_JSON}],[{VALID_QUOTE_JSON}]",
        f"[1, {VALID_QUOTE_JSON}]",
        f'[{VALID_QUOTE_JSON}, ""]',
        f"[[{VALID_QUOTE_JSON}]]",
        "[{'symbol': 'A'}]",
        '[{"symbol": "A", "priceData": {"close": NaN}}]',
    ]
    expected = dict.fromkeys(malformed_lines, (0, "bad_line")) | dict.fromkeys(
        ["", "  "], (0, "blank_line")
    )
    assert (
        get_errors_by_line(spark, [*expected, "[]", f" [ {VALID_QUOTE_JSON} ] "])
        == expected
    )


def test_invalid_quote_reports_first_matching_reason(spark):
    reasons = {
        "null": "null_quote",
        '{"priceData": 0}': "no_symbol",
        '{"Symbol": "A", "priceData": {}}': "no_symbol",
        '{"symbol": "A"}': "no_price_data",
        '{"symbol": "A", "priceData": [{"close": 1}]}': "no_price_data",
        '{"symbol": "A", "priceData": {"high": "1,000"}}': "bad_number",
    }
    expected = {
        f"[{VALID_QUOTE_JSON}, {element}, {VALID_QUOTE_JSON}]": (2, reason)
        for element, reason in reasons.items()
    }
    valid_line = '[{"symbol": "", "timestamp": "soon", "priceData": {"Close": "x", "open": null}, "extra": [1]}]'
    assert get_errors_by_line(spark, [*expected, valid_line]) == expected


def test_parses_only_json_numbers_and_decimal_strings(spark):
    valid_values = {
        1.5: 1.5,
        7: 7.0,
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "1d": 1.0,
        "2.5F": 2.5,
        "+.5": 0.5,
        "-3.": -3.0,
    }
    invalid_values = [
        "",
        "abc",
        "1,000",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "0x10p0",
        "1_0",
        "１２",
        True,
        {},
    ]
    line = json.dumps(
        [quote("A", close=raw_value) for raw_value in [*valid_values, *invalid_values]]
    )
    ticks = parse_ticks(make_feed_lines_df(spark, [line]), on_error=DROP)
    assert_rows_equal(
        ticks.select("quote_no", "close"), list(enumerate(valid_values.values(), 1))
    )


def test_bar_time_is_parsed_as_utc_and_null_when_invalid(spark):
    invalid_timestamps = [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 00:05:00\n",
        None,
    ]
    timestamps = ["2024-01-01 00:05:00", *invalid_timestamps]
    ticks = parse_ticks(
        make_feed_lines_df(
            spark, [json.dumps([quote("A", timestamp) for timestamp in timestamps])]
        )
    )
    assert_rows_equal(
        ticks.select("quote_no", F.unix_millis("bar_time")),
        [(1, epoch_ms_at(5)), *((n, None) for n in range(2, 7))],
    )


def test_each_analysis_validates_only_its_own_fields(spark):
    quotes = [
        quote("BAD_PRICE", open="1", close="2", high="n/a", volume="3"),
        quote("NO_OPEN", Open="1", close="2", volume="3"),
        quote("NO_VOLUME", open="1", close="2"),
    ]
    lines = make_feed_lines_df(spark, [json.dumps(quotes)])
    assert_rows_equal(
        parse_volumes(lines, DROP).select("symbol"), [("BAD_PRICE",), ("NO_OPEN",)]
    )
    assert_rows_equal(
        parse_per_rule(lines, RULES, DROP).select("rule", "symbol"),
        [
            ("moving_average", "NO_OPEN"),
            ("moving_average", "NO_VOLUME"),
            ("max_profit", "NO_VOLUME"),
            ("rsi", "NO_VOLUME"),
            ("highest_volume", "BAD_PRICE"),
            ("highest_volume", "NO_OPEN"),
        ],
    )


@pytest.mark.parametrize(
    ("analysis", "text", "reason"),
    [
        ("moving_average", "", "blank_line"),
        ("moving_average", "[null]", "null_quote"),
        ("moving_average", '[{"priceData": {"close": "1"}}]', "no_symbol"),
        ("max_profit", '[{"symbol": "A", "priceData": {"close": "1"}}]', "no_open"),
        (
            "rsi",
            '[{"symbol": "A", "priceData": {"open": "1", "close": "NaN"}}]',
            "bad_number",
        ),
        ("highest_volume", VALID_QUOTE_JSON, "bad_line"),
    ],
)
def test_fail_mode_raises_with_reason_and_line_location(spark, analysis, text, reason):
    measures = ANALYSES[analysis].measure(
        make_feed_lines_df(spark, [f"[{VALID_QUOTE_JSON}]", text]),
        TEN_MINUTE_WINDOWS,
        "fail",
    )
    with pytest.raises(
        PySparkException, match=rf"\({reason}\) at file_name=c/poll.json, line_no=2"
    ):
        measures.collect()


def test_valid_feed_passes_strict_check(spark):
    result_df = strict_feed_check(
        make_feed_lines_df(spark, ["[]", f"[{VALID_QUOTE_JSON}]"]), RULES
    )
    assert_rows_equal(result_df, [(analysis, 2, 0, None, None) for analysis in RULES])


def test_keys_are_unescaped_and_counted_once_per_quote(spark):
    line = r'[{"a": null, "\u0061": 2, "priceData": {"close": {"deep": 1}}}, {"priceData": "{\"x\": 1}"}]'
    profile = wire_key_profile(make_feed_lines_df(spark, [line])).select(
        "scope", "key_name", "quote_count", "expected"
    )
    assert_rows_equal(
        profile,
        [
            ("quote", "a", 1, False),
            ("quote", "priceData", 2, True),
            ("priceData", "close", 1, True),
        ],
    )


def test_read_feed_numbers_lines_and_uses_file_mtime_as_arrival_time(spark, tmp_path):
    folder = tmp_path / "the feed+1"
    write_feed_file(folder, "c 1/é+%.json", at(1), "[]", "", "last")
    write_feed_file(folder, "crlf.json", at(0), "one\r", "two")
    write_feed_file(folder, "empty.json", at(2))
    lines = read_feed(spark, str(folder)).withColumn(
        "arrived_at", F.unix_millis("arrived_at")
    )
    expected = [
        ("c 1/é+%.json", line_no, epoch_ms_at(1), text)
        for line_no, text in enumerate(["[]", "", "last"], 1)
    ]
    assert_rows_equal(
        lines,
        [
            *expected,
            ("crlf.json", 1, START_TIME_MS, "one"),
            ("crlf.json", 2, START_TIME_MS, "two"),
        ],
    )
    unnumbered_lines = read_feed(spark, str(folder), numbered=False)
    assert_rows_equal(
        unnumbered_lines,
        read_feed(spark, str(folder)).withColumn("line_no", F.lit(None)),
    )


def test_unknown_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="error mode"):
        parse_ticks(make_feed_lines_df(spark, []), on_error="ignore")
    with pytest.raises(ValueError, match="layout"):
        read_feed(spark, "anywhere", "csv")
    with pytest.raises(ValueError, match="no field"):
        QuoteRule(needs=("Close",))
