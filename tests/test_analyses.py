"""Tests for the four analyses, using hand-computed cases and property-based tests on generated ticks."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import at, epoch_ms_at, tick, make_ticks_df, write_table
from tests.comparing import assert_rows_equal
from tickloom.catalog import get_analysis
from tickloom.functions.clock import TEN_MINUTE_WINDOWS
from tickloom.operators import analyses, ranking, totals
from tickloom.sources.tables import TICKS
from tickloom.streaming.run import Clock, Mode, Run, append_windows

PRICE_CHANGES = {
    "MIX": [3, -1, -1],
    "ONE_BIG": [1, -2],
    "ONE_SMALL": [2, -1],
    "ONE_EQUAL": [1, -1],
    "UP": [1, 2],
    "UP2": [2, 1],
    "DOWN": [-1, -2],
    "FLAT": [0, 0],
}


def make_bars_with_price_changes(symbols=PRICE_CHANGES):
    return [
        tick(0, symbol, at(1), 100.0 + change, open=100.0)
        for symbol in symbols
        for change in PRICE_CHANGES[symbol]
    ]


def first_window(df):
    return df.filter(F.col("window_end_ms") == epoch_ms_at(5)).drop("window_end_ms")


def test_rsi_requires_both_gain_and_loss(spark):
    result_df = first_window(
        analyses.rsi(make_ticks_df(spark, make_bars_with_price_changes()))
    )
    assert_rows_equal(
        result_df,
        [
            ("MIX", 2, 60.0),
            ("ONE_BIG", 1, 100 / 3),
            ("ONE_SMALL", 1, 200 / 3),
            ("ONE_EQUAL", 1, 50.0),
        ],
    )


def test_rsi_preserves_sign_of_single_loss_when_enabled(spark):
    result_df = first_window(
        analyses.rsi(
            make_ticks_df(spark, make_bars_with_price_changes()),
            signed_single_loss=True,
        )
    )
    assert_rows_equal(
        result_df,
        [
            ("MIX", 2, 60.0),
            ("ONE_BIG", 1, -100.0),
            ("ONE_SMALL", 1, 200.0),
            ("ONE_EQUAL", 1, -math.inf),
        ],
    )


def test_ties_are_broken_by_ascending_symbol(spark):
    ticks_df = make_ticks_df(
        spark, make_bars_with_price_changes(["UP2", "UP", "ONE_SMALL"])
    )
    assert_rows_equal(
        first_window(analyses.max_profit(ticks_df)),
        [("UP", 1.5, "Stock: -> UP , Profit: -> 1.5")],
    )
    assert_rows_equal(
        first_window(analyses.highest_volume(ticks_df)).drop("message"),
        [("ONE_SMALL", 200.0)],
    )


def test_max_profit_returns_null_symbol_for_window_without_profit(spark):
    result_df = first_window(
        analyses.max_profit(
            make_ticks_df(spark, make_bars_with_price_changes(["DOWN", "FLAT"]))
        )
    )
    assert_rows_equal(
        result_df, [(None, 0.0, "No profitable stock found during last 10 minutes")]
    )


def test_floating_point_error_does_not_break_ties_or_create_profit(spark):
    bars = [
        ("B", 0.1, 0.4),
        ("A", 100.0, 100.3),
        ("0", 100.1, 100.2),
        ("0", 100.3, 100.2),
    ]
    ticks_df = make_ticks_df(
        spark,
        [
            tick(0, symbol, at(1), close_price, open=open_price)
            for symbol, open_price, close_price in bars
        ],
    )
    ranked_df = first_window(
        totals.with_window_end(ranking.rank_by_profit(totals.window_profits(ticks_df)))
    )
    result_df = ranked_df.select("symbol", F.col("profit") > 0, "profit_rank")
    assert_rows_equal(result_df, [("A", True, 1), ("B", True, 2), ("0", False, 3)])


def test_streaming_analysis_matches_batch(spark, tmp_path):
    write_table(tmp_path / "in", TICKS, make_bars_with_price_changes())
    stream_df = TICKS.load(spark, str(tmp_path / "in"), streaming=True)
    clock = Clock.of_windows(Run(Mode.FINISH), stream_df, "ts", TEN_MINUTE_WINDOWS)
    job = append_windows(
        analyses.max_profit(clock.timed()), clock, str(tmp_path / "out")
    )
    assert_rows_equal(
        job.wait().read(),
        analyses.max_profit(make_ticks_df(spark, make_bars_with_price_changes())),
    )


def test_get_analysis_rejects_unknown_name_and_unsupported_option():
    with pytest.raises(ValueError, match="unknown analysis"):
        get_analysis("RSI")
    with pytest.raises(ValueError, match="only to rsi"):
        get_analysis("max_profit", signed_single_loss=True)


PRICE_STRATEGY = st.integers(1, 40).map(lambda sixteenths: sixteenths / 16)
BARS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("ABC"), st.integers(0, 20), PRICE_STRATEGY, PRICE_STRATEGY
    ),
    min_size=1,
    max_size=40,
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(bars=BARS_STRATEGY)
def test_moving_average_and_rsi_match_python_reference(spark, bars):
    groups = defaultdict(list)
    for symbol, minute, open_price, close_price in bars:
        for window_end_offset in (5, 10):
            groups[epoch_ms_at(minute - minute % 5 + window_end_offset), symbol].append(
                (close_price, close_price - open_price)
            )
    expected_averages, expected_rsi = [], []
    for key, group_rows in groups.items():
        close_prices, changes = zip(*group_rows)
        expected_averages.append((*key, len(close_prices), fmean(close_prices)))
        if min(changes) < 0 < max(changes):
            expected_rsi.append(
                (
                    *key,
                    100
                    * sum(change for change in changes if change > 0)
                    / sum(map(abs, changes)),
                )
            )

    rows = [
        tick(0, symbol, at(minute), close_price, open=open_price)
        for symbol, minute, open_price, close_price in bars
    ]
    ticks_df = make_ticks_df(spark, rows)
    assert_rows_equal(analyses.moving_average(ticks_df), expected_averages)
    assert_rows_equal(analyses.rsi(ticks_df).drop("loss_count"), expected_rsi)
