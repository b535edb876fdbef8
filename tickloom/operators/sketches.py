"""Approximate aggregations using small mergeable sketches, which avoid buffering or sorting entire groups."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MINUTE_MS,
    period_start_ms,
    seconds_between,
    utc_date,
)
from tickloom.functions.indicators import bar_return
from tickloom.operators.ticks import usable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# HyperLogLog with 2**14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# A symbol's volume is underestimated by at most 1 / VOLUME_COUNTERS of the day's total volume.
VOLUME_COUNTERS = 400


def bar_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of distinct (symbol, minute) pairs per load date."""
    bar_hash = F.xxhash64("symbol", period_start_ms("ts", MINUTE_MS))
    return (
        usable(ticks)
        .groupBy(utc_date("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(bar_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_bar_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct bar counts from one sketch per day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_date"))
    return sketches.select(
        "load_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("bars_so_far"),
    )


def estimate_bars_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate the number of distinct ``bars`` loaded from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(
        F.col("load_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("bars")
    )


def return_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of each symbol's bar returns, as ``p01``, ``p05`` and so on."""
    bars = usable(ticks, positive=["open", "close"], present=["symbol"])
    return bars.groupBy("symbol").agg(
        F.count("*").alias("tick_count"), *_quantiles(bar_return(), percentiles)
    )


def delay_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the max and approximate quantiles of delivery delay in seconds per arrival hour. Supports streaming."""
    delay = seconds_between("ts", "received_at")
    hourly_stats = (
        usable(ticks, present=["ts"])
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("tick_count"),
            F.max(delay).alias("max_delay"),
            *_quantiles(delay, percentiles),
        )
    )
    return hourly_stats.select(
        F.unix_millis("window.start").alias("hour_start_ms"),
        *hourly_stats.drop("window").columns,
    )


def symbol_and_total_volumes(ticks: DataFrame) -> DataFrame:
    """Emit each tick's ``load_date`` and ``volume`` twice: with its symbol, and with null for the daily total."""
    return usable(ticks, positive=["volume"], present=["symbol"]).select(
        utc_date("received_at").alias("load_date"),
        F.explode(F.array("symbol", F.lit(None))).alias("symbol"),
        "volume",
    )


def shrink_volume_counters(
    shares: DataFrame, counters: int = VOLUME_COUNTERS
) -> DataFrame:
    """Reduce volume shares to a daily Misra-Gries summary of at most ``counters`` symbols, plus the exact total.

    Each retained counter is decremented by the largest evicted volume. Results can be merged and reduced again.
    """
    volume = F.col("volume")
    first_evicted_rank = counters + 2
    day_window = Window.partitionBy("load_date")
    decrement = F.zeroifnull(
        F.max(F.when(F.col("place") == first_evicted_rank, volume)).over(day_window)
    )
    return (
        shares.groupBy("load_date", "symbol")
        .agg(F.sum(volume).alias("volume"))
        .withColumn(
            "place",
            F.row_number().over(
                day_window.orderBy(F.col("symbol").isNotNull(), volume.desc(), "symbol")
            ),
        )
        .filter(F.col("place") <= first_evicted_rank)
        .withColumn(
            "volume",
            F.when(F.col("symbol").isNull(), volume).otherwise(volume - decrement),
        )
        .filter(volume > 0)
        .drop("place")
    )


def volume_leaders(counters: DataFrame, least_share: float = 0.015) -> DataFrame:
    """Return the heavy hitters: symbols whose volume counter is at least ``least_share`` of the daily total."""
    day_volume = F.max(F.when(F.col("symbol").isNull(), F.col("volume"))).over(
        Window.partitionBy("load_date")
    )
    return (
        counters.withColumn("day_volume", day_volume)
        .filter(
            F.col("symbol").isNotNull()
            & (F.col("volume") >= least_share * F.col("day_volume"))
        )
        .withColumnRenamed("volume", "estimated_volume")
    )


def _quantiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
