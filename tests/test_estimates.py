"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_sorted_rows, run_sql
from tickloom.operators import sketches
from tickloom.plans import estimates
from tickloom.plans.common_sql import utc_date_sql
from tickloom.sources.tables import TICKS


@pytest.fixture(params=["odd_market", "sample_market"])
def market(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(quantiles, probabilities, values, tolerance):
    values = sorted(values)
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        ranks = (
            math.floor((probability - 0.001) * len(values)),
            math.ceil((probability + 0.001) * len(values)) + 1,
        )
        low, high = (values[min(max(rank, 1), len(values)) - 1] for rank in ranks)
        assert low - tolerance <= estimate <= high + tolerance


def assert_heavy_hitters(leaders, exact_volumes):
    daily_totals = Counter()
    for (date, _), volume in exact_volumes.items():
        daily_totals[date] += volume
    for date, symbol, estimate, day_volume in leaders:
        assert day_volume == pytest.approx(daily_totals[date], rel=1e-12)
        assert exact_volumes[date, symbol] >= 0.01 * day_volume
        assert abs(estimate - exact_volumes[date, symbol]) <= 0.005 * day_volume
    required_keys = {
        key
        for key, volume in exact_volumes.items()
        if volume >= 0.02 * daily_totals[key[0]]
    }
    assert required_keys <= {row[:2] for row in leaders}


def test_return_quantiles(spark, market):
    valid_filter = "symbol IS NOT NULL AND isfinite(open) AND isfinite(close) AND open > 0 AND close > 0"
    sql = f"SELECT symbol, list(close / open - 1) FROM ticks WHERE {valid_filter} GROUP BY 1"
    returns = dict(to_sorted_rows(run_sql(market, sql)))
    actual = to_sorted_rows(estimates.approx_return_quantiles(spark, market))
    assert {row[0]: row[1] for row in actual} == {
        symbol: len(values) for symbol, values in returns.items()
    }
    for symbol, _, *quantiles in actual:
        assert_quantiles(
            quantiles, [0.01, 0.05, 0.5, 0.95, 0.99], returns[symbol], 1e-12
        )


def test_delay_quantiles(spark, market):
    hour_sql = "epoch_us(received_at) // 3600000000 * 3600000"
    delay_sql = "(epoch_us(received_at) - epoch_us(ts)) / 1e6"
    delays = dict(
        to_sorted_rows(
            run_sql(
                market,
                f"SELECT {hour_sql}, list({delay_sql}) FROM ticks WHERE ts IS NOT NULL GROUP BY 1",
            )
        )
    )
    actual = to_sorted_rows(estimates.approx_delay_quantiles(spark, market))
    assert [row[:3] for row in actual] == [
        (start, len(values), max(values)) for start, values in delays.items()
    ]
    for start, _, _, *quantiles in actual:
        assert_quantiles(quantiles, [0.5, 0.95, 0.99], delays[start], 1e-6)


def test_bar_coverage(spark, market):
    bars_sql = f"SELECT {utc_date_sql('received_at')}, list(symbol || '@' || epoch_us(ts) // 60000000) FROM ticks"
    daily_bars = to_sorted_rows(
        run_sql(
            market, f"{bars_sql} WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY 1"
        )
    )
    seen_keys = set()
    for (date, bar_keys), actual in zip(
        daily_bars,
        to_sorted_rows(estimates.approx_bar_coverage(spark, market)),
        strict=True,
    ):
        seen_keys.update(bar_keys)
        assert actual[:2] == (date, len(bar_keys))
        assert actual[2:] == pytest.approx(
            (len(set(bar_keys)), len(seen_keys)), rel=0.05, abs=2
        )

    (start_date, start_keys), (end_date, end_keys) = daily_bars[1:3]
    (union_estimate,) = sketches.estimate_bars_between(
        sketches.bar_sketches(TICKS.read(spark, market)), start_date, end_date
    ).first()
    assert union_estimate == pytest.approx(
        len({*start_keys, *end_keys}), rel=0.05, abs=2
    )


def test_streamed_volume_leaders(spark, odd_market):
    valid_filter = "symbol IS NOT NULL AND isfinite(volume) AND volume > 0"
    sql = f"SELECT {utc_date_sql('received_at')}, symbol, sum(volume) FROM ticks WHERE {valid_filter} GROUP BY ALL"
    exact_volumes = run_sql(odd_market, sql)
    leaders = to_sorted_rows(estimates.approx_volume_leaders(spark, odd_market))
    assert_heavy_hitters(
        leaders,
        {
            (date, symbol): volume
            for date, symbol, volume in to_sorted_rows(exact_volumes)
        },
    )


def test_volume_counters_stay_bounded_with_high_symbol_cardinality(spark):
    ticks = spark.range(20_000).select(
        "id",
        (F.col("id") % 5000).cast("string").alias("symbol"),
        (
            1e6
            / (F.col("id") % 5000 + 1)
            ** F.when(F.col("id") < 15_000, 0.8).otherwise(0.6)
        ).alias("volume"),
        F.timestamp_seconds("id").alias("received_at"),
    )
    counters = sketches.symbol_and_total_volumes(ticks.limit(0))
    for batch_id in range(3):
        batch_counters = sketches.shrink_volume_counters(
            sketches.symbol_and_total_volumes(ticks.filter(F.col("id") % 3 == batch_id))
        )
        counters = sketches.shrink_volume_counters(counters.unionByName(batch_counters))
    assert counters.count() <= sketches.VOLUME_COUNTERS + 1

    exact_volumes = (
        sketches.symbol_and_total_volumes(ticks)
        .dropna()
        .groupBy("load_date", "symbol")
        .sum("volume")
    )
    leaders = to_sorted_rows(sketches.volume_leaders(counters))
    assert leaders
    assert_heavy_hitters(
        leaders,
        {
            (date, symbol): volume
            for date, symbol, volume in to_sorted_rows(exact_volumes)
        },
    )
