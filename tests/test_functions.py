"""Tests for time windows, indicator formulas and text formatting."""

import decimal
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import at, epoch_ms_at, tick, make_ticks_df
from tests.comparing import assert_rows_equal, to_sorted_rows
from tickloom.functions import clock, indicators, text
from tickloom.functions.clock import Windows
from tickloom.functions.numbers import format_double


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def reference_format_number(value):
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    number = decimal.Decimal(repr(value)).normalize()
    first, *rest = map(str, number.as_tuple().digits)
    return f"{'-' * (value < 0)}{first}.{''.join(rest) or 0}E{number.adjusted()}"


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    timestamps = {1: at(5, microseconds=-1), 2: at(5), 3: None}
    ticks = make_ticks_df(
        spark, [tick(tick_id, "A", ts, 1.0) for tick_id, ts in timestamps.items()]
    )
    window_ends = ticks.select("tick_id", clock.sliding_window("ts")).select(
        "tick_id", clock.output_id()
    )
    assert_rows_equal(
        window_ends,
        [
            (1, epoch_ms_at(5)),
            (1, epoch_ms_at(10)),
            (2, epoch_ms_at(10)),
            (2, epoch_ms_at(15)),
        ],
    )


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(240, 120, 45), Windows(700, 300, 1), Windows(60, 60)]
)
def test_first_and_last_window_ends_match_sliding_windows(spark, windows):
    timestamps = spark.range(-1500, 1500).select(
        F.timestamp_millis(F.col("id") * 500).alias("ts")
    )
    windows_by_ts = timestamps.select(
        "ts", clock.sliding_window("ts", windows)
    ).groupBy("ts")
    assert_rows_equal(
        timestamps.select(
            "ts",
            clock.first_window_end_ms("ts", windows),
            clock.last_window_end_ms("ts", windows),
        ),
        windows_by_ts.agg(F.min(clock.output_id()), F.max(clock.output_id())),
    )


@pytest.mark.parametrize(
    "seconds", [(600, 0), (300, 600), (600, 300, 300), (600, 300, -1)]
)
def test_rejects_invalid_window_parameters(seconds):
    with pytest.raises(ValueError):
        Windows(*seconds)


def test_dates_and_hours_are_utc_for_pre_epoch_timestamps(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    date, hour, slot_end = evaluate(
        spark,
        clock.utc_date(timestamp),
        clock.utc_hour(timestamp),
        clock.slot_end_ms(timestamp),
    )
    assert (date.isoformat(), hour, slot_end) == ("1969-12-31", 23, 0)


def test_format_double_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        4200.0,
        0.001,
        5e-4,
        1e7,
        -1.25e7,
        2e23,
        9.5e21,
        2.0**-31,
        1.7e308,
    ]
    values += [round(rng.uniform(0, 2000), 4) for _ in range(500)]
    values += [10 ** rng.uniform(-12, 15) for _ in range(500)]
    formatted_df = spark.createDataFrame(pa.table({"value": values})).select(
        "value", format_double(F.col("value"))
    )
    assert [
        (value, actual)
        for value, actual in to_sorted_rows(formatted_df)
        if actual != reference_format_number(value)
    ] == []


def test_report_lines(spark):
    symbol = F.lit("A,B")
    assert evaluate(
        spark,
        text.format_pair_line(symbol, F.lit(-math.inf)),
        text.format_volume_message(symbol, F.lit(1.25e7)),
        text.format_profit_message(symbol, F.lit(5e-4), F.lit(600)),
        text.format_profit_message(symbol, F.lit(0.0), F.lit(600)),
        text.format_profit_message(symbol, F.lit(0.0), F.lit(90)),
    ) == (
        "(A,B,-Infinity)",
        "Stock: -> A,B , Highest Trading Volume: -> 1.25E7",
        "Stock: -> A,B , Profit: -> 5.0E-4",
        "No profitable stock found during last 10 minutes",
        "No profitable stock found during last 90 seconds",
    )


def test_format_tick_line_handles_nulls_and_non_finite_values(spark):
    ticks = make_ticks_df(
        spark, [tick(1, None, at(), math.nan, open=17.25, high=math.inf, low=None)]
    )
    assert_rows_equal(
        ticks.select(text.format_tick_line()), [("null,100.0,Infinity,null,NaN,17.25",)]
    )


def test_indicator_edge_cases(spark):
    assert evaluate(
        spark,
        indicators.relative_strength(F.lit(3.0), F.lit(0.0)),
        indicators.rsi_from_strength(F.lit(-1.0)),
        indicators.net_profit(F.lit(100.2), F.lit((100.1 + 100.3) / 2)),
        indicators.rsi_zone(F.lit(70.0000004)),
        indicators.rsi_zone(F.lit(29.999999)),
    ) == (0.0, -math.inf, 0.0, "neutral", "oversold")
