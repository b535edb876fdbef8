"""Tests on a recorded feed of ten polls of four symbols, where collectors resend and revise the same closing bar."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import write_feed_file, quote
from tests.comparing import assert_rows_equal
from tickloom.catalog import ANALYSES
from tickloom.functions.clock import TEN_MINUTE_WINDOWS
from tickloom.functions.wire import BAR_FIELDS
from tickloom.sources.feed import read_feed

# The versions of each symbol's bar, as open, high, low, close and volume.
QUOTE_VERSIONS = {
    "MSFT": [
        "112.3900 112.4300 112.2400 112.3400 902680",
        "112.3900 112.4300 112.2200 112.3300 905599",
    ],
    "ADBE": [
        "263.3400 263.6600 263.3100 263.6000 855681",
        "263.6000 263.6000 263.6000 263.6000 855205",
    ],
    "GOOGL": [
        "1231.4399 1231.4399 1231.4399 1231.4399 351766",
        "1231.4399 1231.4399 1231.4399 1231.4399 351966",
    ],
    "FB": ["175.6700 175.7500 175.6200 175.7200 339401"],
}
# Maps each poll's arrival time (epoch seconds) to the version index for each symbol. One poll omits the last symbol.
QUOTE_VERSIONS_BY_POLL = {
    1535871644: (0, 0, 0, 0),
    1535871695: (1, 1, 0, 0),
    1535871747: (1, 1, 1, 0),
    1535871799: (0, 0, 0, 0),
    1535871851: (1, 0, 0, 0),
    1535871903: (1, 0, 1, 0),
    1535871955: (0, 1, 1),
    1535872006: (0, 1, 0, 0),
    1535872058: (0, 1, 0, 0),
    1535872110: (0, 1, 1, 0),
}
WINDOW_ENDS_MS = (1535871900000, 1535872200000, 1535872500000)


@pytest.fixture
def results_of(spark, tmp_path):
    for epoch_seconds, versions in QUOTE_VERSIONS_BY_POLL.items():
        bars = {
            symbol: QUOTE_VERSIONS[symbol][version].split()
            for symbol, version in zip(QUOTE_VERSIONS, versions)
        }
        quotes = [
            quote(symbol, "2018-08-31 15:59:00", **dict(zip(BAR_FIELDS, bar)))
            for symbol, bar in bars.items()
        ]
        write_feed_file(
            tmp_path,
            f"{epoch_seconds}.json",
            datetime.datetime.fromtimestamp(epoch_seconds, datetime.UTC),
            quotes,
        )

    def run_analysis(name):
        analysis = ANALYSES[name]
        return analysis.conclude(
            analysis.measure(
                read_feed(spark, str(tmp_path)), TEN_MINUTE_WINDOWS, "fail"
            )
        )

    return run_analysis


def make_window_rows(symbol, *values):
    return [
        (end_ms, symbol, value)
        for end_ms, value in zip(WINDOW_ENDS_MS, values, strict=True)
    ]


def test_moving_average_includes_duplicate_quotes(results_of):
    averages = results_of("moving_average")
    assert_rows_equal(
        averages.drop("tick_count"),
        make_window_rows("MSFT", 112.334, 112.336, 112.338)
        + make_window_rows("ADBE", 263.6, 263.6, 263.6)
        + make_window_rows("GOOGL", 1231.4399, 1231.4399, 1231.4399)
        + make_window_rows("FB", 175.72, 175.72, 175.72),
    )
    assert_rows_equal(
        averages.filter(F.col("symbol") == "FB").drop("avg_close"),
        make_window_rows("FB", 5, 9, 4),
    )


def test_top_symbols_by_profit_and_volume(results_of):
    assert_rows_equal(
        results_of("max_profit").drop("message"),
        make_window_rows("ADBE", 0.156, 0.104, 0.052),
    )
    assert_rows_equal(
        results_of("highest_volume").drop("message"),
        make_window_rows("MSFT", 4522157.0, 9038476.0, 4516319.0),
    )


def test_rsi_is_empty_when_no_symbol_has_both_gains_and_losses(results_of):
    assert results_of("rsi").isEmpty()
