"""Tests for segmented series, with recurrences checked against sequential reference implementations."""

import itertools
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import at, tick, make_ticks_df
from tests.comparing import assert_rows_equal, to_sorted_rows
from tickloom.operators import indicators, trades
from tickloom.operators.lanes import plan_salts
from tickloom.operators.segments import MAX_CUTS, SEGMENT_ROWS_SETTING, segment_rows
from tickloom.operators.series import segment_series, sum_of
from tickloom.session import scoped_settings
from tickloom.sources.tables import TICKS


@pytest.fixture(params=[7, 100, 10**6], ids=["many segments", "sampled cuts", "uncut"])
def any_segments(spark, request):
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def histories(odd_market):
    """Return a chronological list of ``(tick_id, close)`` pairs for each symbol."""
    rows = {
        row["tick_id"]: row for row in pq.read_table(TICKS.path(odd_market)).to_pylist()
    }.values()
    non_null_rows = (
        row for row in rows if None not in (row["symbol"], row["ts"], row["close"])
    )
    valid_rows = (row for row in non_null_rows if math.isfinite(row["close"]))
    by_symbol = defaultdict(list)
    for row in sorted(valid_rows, key=lambda row: (row["ts"], row["tick_id"])):
        by_symbol[row["symbol"]].append((row["tick_id"], row["close"]))
    return list(by_symbol.values())


def make_skewed_ticks(spark, num_rows):
    """Build skewed ticks where half of the rows share the same symbol and timestamp."""
    is_hot_key = F.col("id") % 2 == 0
    return spark.range(num_rows).select(
        F.col("id").alias("tick_id"),
        F.when(is_hot_key, "HOT")
        .otherwise((F.col("id") % 1000).cast("string"))
        .alias("symbol"),
        F.timestamp_seconds(F.when(is_hot_key, 0).otherwise(F.col("id"))).alias("ts"),
    )


def test_exponential_averages_match_sequential_reference(
    spark, odd_market, histories, any_segments
):
    expected = []
    for history in histories:
        fast_ema = slow_ema = history[0][1]
        for tick_id, close in history:
            fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
            expected.append((tick_id, fast_ema, slow_ema))
    assert_rows_equal(
        indicators.exponential_averages(TICKS.read(spark, odd_market)).drop(
            "symbol", "ts"
        ),
        expected,
    )


def test_smoothed_rsi_matches_sequential_reference(
    spark, odd_market, histories, any_segments
):
    expected = []
    for history in histories:
        gain = loss = 0.0
        for count, ((_, prev_close), (tick_id, close)) in enumerate(
            itertools.pairwise(history), 1
        ):
            decay = 1 if count <= 14 else 13 / 14
            gain = decay * gain + max(close - prev_close, 0) / 14
            loss = decay * loss + max(prev_close - close, 0) / 14
            if count >= 14:
                expected.append(
                    (tick_id, 100 * gain / (gain + loss) if gain + loss else 50.0)
                )
    assert_rows_equal(
        indicators.smoothed_rsi(TICKS.read(spark, odd_market)).drop("symbol", "ts"),
        expected,
    )


def test_best_trades_match_brute_force(spark, histories):
    price_series = [
        [close for _, close in history[:13] if close > 0]
        for history in histories
        if len(history) > 1
    ]
    price_series += [[5.0], [5.0, 4.0, 3.0]]

    def compute_max_profit(closes, max_trades):
        candidates = (
            prices
            for count in range(max_trades + 1)
            for prices in itertools.combinations(closes, 2 * count)
        )
        return max(
            math.fsum(prices[1::2]) - math.fsum(prices[::2]) for prices in candidates
        )

    rows = [
        tick(100 * series_id + minute, str(series_id), at(minute), close)
        for series_id, closes in enumerate(price_series)
        for minute, close in enumerate(closes)
    ]
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: 3}):
        actual = trades.best_trades(make_ticks_df(spark, rows))
    assert_rows_equal(
        actual,
        [
            (
                str(n),
                *(compute_max_profit(closes, max_trades) for max_trades in (1, 2, 3)),
            )
            for n, closes in enumerate(price_series)
        ],
    )
    assert all(
        profit_1 <= profit_2 <= profit_3 <= 3 * profit_1
        for _, profit_1, profit_2, profit_3 in to_sorted_rows(actual)
    )


def test_trade_ties_are_broken_by_earliest_sell_and_buy(spark, short_segments):
    closes = [12.0, 10.0000000002, 10.0, 11.0, 9.0, 10.0000000001]
    ticks = make_ticks_df(
        spark, [tick(tick_id, "A", at(), close) for tick_id, close in enumerate(closes)]
    )
    assert_rows_equal(
        trades.best_single_trade(ticks).drop("trade_date"), [("A", 1.0, 1, 3)]
    )


def test_hot_key_is_segmented_evenly_despite_identical_timestamps(spark):
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: 2000}):
        series = segment_series(make_skewed_ticks(spark, 100_000), ["symbol"])
    max_rows, total_rows = (
        series.rows.groupBy(*series.segment_key)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total_rows == 100_000
    assert max_rows < 4000


def test_only_hot_keys_are_salted_and_join_preserves_all_rows(spark):
    ticks = make_skewed_ticks(spark, 100_000)
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: 2000}):
        salt_plan = plan_salts(ticks, ["symbol"])
    replicated_symbols = salt_plan.copy(ticks.select("symbol").distinct())
    assert_rows_equal(replicated_symbols.filter(F.col("lane") == 1), [("HOT", 1)])
    joined = salt_plan.deal(ticks, "tick_id").join(
        replicated_symbols, ["symbol", "lane"]
    )
    max_rows, total_rows = (
        joined.groupBy("symbol", "lane")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert total_rows == 100_000
    assert max_rows < 4000


def test_running_totals_carry_across_thousands_of_segments(spark, short_segments):
    series = segment_series(
        make_skewed_ticks(spark, 60_000), ["symbol"], previous=["tick_id"]
    )
    hot_key_df = series.running(seen=sum_of(F.lit(1))).filter(F.col("symbol") == "HOT")
    expected = [
        (tick_id, tick_id - 2 if tick_id else None, tick_id // 2 + 1)
        for tick_id in range(0, 60_000, 2)
    ]
    assert_rows_equal(
        hot_key_df.select("tick_id", "previous_tick_id", "seen"), expected
    )


def test_segment_count_is_bounded_for_any_input_size(spark):
    assert all(
        num_rows / segment_rows(spark, num_rows) <= MAX_CUTS
        for num_rows in (10**6, 10**12, 10**15)
    )
